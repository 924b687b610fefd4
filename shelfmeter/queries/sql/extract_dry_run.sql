WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(server_time)), max(server_time), INTERVAL 1 MONTH)) AS start
    FROM log_events
),
periods AS (
    SELECT unnest(['visits', 'events']) AS dataset, idsite, year(start)::INT AS year, month(start)::INT AS month
    FROM site_sources, months
)
SELECT dataset, idsite, year, month, count(row_id) AS row_count,
       ceil(count(row_id) / 100000)::BIGINT AS chunks, count(row_id) = 0 AS no_data
FROM periods
LEFT JOIN extract_month_load USING (dataset, idsite, year, month)
GROUP BY ALL
