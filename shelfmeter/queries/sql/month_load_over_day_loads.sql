WITH closed AS (SELECT year(min(server_time)) AS year, month(min(server_time)) AS month FROM log_events)
SELECT dataset, idsite, year, month, day, count(*) AS row_count, min(row_id) AS min_id, max(row_id) AS max_id
FROM (
    SELECT * FROM extract_month_load SEMI JOIN closed USING (year, month)
    UNION ALL
    SELECT * FROM extract_day_load ANTI JOIN closed USING (year, month)
)
GROUP BY ALL
