WITH filed AS (
    SELECT dataset, idsite, year, month, day FROM extract_day_load
    UNION ALL
    SELECT dataset, idsite, year, month, NULL FROM extract_month_load
)
SELECT t.run_id, t.idsite, t.year, t.month, t.day,
       CASE WHEN t.month IS NULL THEN 'rejected' WHEN dry_run THEN 'dry_run'
            WHEN count(dataset) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       CASE WHEN t.month IS NOT NULL THEN count(*) FILTER (dataset = 'visits') END AS visit_rows,
       CASE WHEN t.month IS NOT NULL THEN count(*) FILTER (dataset = 'events') END AS event_rows
FROM period_grid t
LEFT JOIN filed f
    ON f.idsite = t.idsite AND f.year = t.year AND f.month = t.month AND f.day IS NOT DISTINCT FROM t.day
GROUP BY t.run_id, t.idsite, t.year, t.month, t.day, dry_run
