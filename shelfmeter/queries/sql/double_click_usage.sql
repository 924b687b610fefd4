SELECT idsite, year, month, identifier, action_type, count(*) AS hits,
       count(*) FILTER (next_time IS NULL OR next_time > server_time + INTERVAL 30 SECOND) AS counted_hits,
       count(DISTINCT idvisit) AS visits
FROM (
    SELECT *, lead(server_time) OVER (PARTITION BY idsite, year, month, idvisit, identifier, action_type
                                      ORDER BY server_time, idlink_va) AS next_time
    FROM (SELECT DISTINCT * FROM clean_events WHERE identifier IS NOT NULL AND action_type IN (1, 2, 3))
)
GROUP BY ALL
