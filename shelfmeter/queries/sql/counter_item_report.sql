WITH visitors AS (
    SELECT idsite, year, month, idvisit, min(idvisitor) AS idvisitor FROM judged_visits WHERE is_human GROUP BY ALL
), clicks AS (
    SELECT *, (idvisitor, date_trunc('hour', server_time)) AS session,
           lead(server_time) OVER (PARTITION BY idvisitor, idsite, year, month, identifier, action_type, action_url
                                   ORDER BY server_time) AS next_time
    FROM identified_events
    JOIN visitors USING (idsite, year, month, idvisit)
    WHERE NOT is_asset AND identifier <> '' AND action_type IN (1, 2, 3)
)
SELECT idsite, year, month, identifier,
       count(*) AS total_item_investigations,
       count(DISTINCT session) AS unique_item_investigations,
       count(*) FILTER (action_type = 3) AS total_item_requests,
       count(DISTINCT session) FILTER (action_type = 3) AS unique_item_requests
FROM clicks
WHERE next_time IS NULL OR next_time > server_time + INTERVAL 30 SECOND
GROUP BY ALL
