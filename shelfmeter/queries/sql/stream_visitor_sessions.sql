WITH hits AS (
    SELECT idvisitor, e.idsite, server_time,
           server_time > lag(server_time) OVER (PARTITION BY idvisitor ORDER BY server_time) + INTERVAL 30 MINUTE
               AS opens
    FROM log_events e
    JOIN log_visits USING (idvisit)
)
SELECT idvisitor, min(server_time) AS session_start, max(server_time) AS session_end, count(*) AS events,
       count(DISTINCT idsite) AS sites
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY idvisitor ORDER BY server_time) AS session FROM hits)
GROUP BY idvisitor, session
