WITH arrivals AS (
    SELECT idsite, server_time::DATE AS date, (row_number() OVER (ORDER BY idlink_va) - 1) // 16 AS wave
    FROM log_events
),
clock AS (SELECT wave + 1 AS wave, quantile_disc(date, 0.5) AS today FROM arrivals GROUP BY arrivals.wave),
delays AS (SELECT idsite, greatest(today - date, 0)::INT AS days_late FROM arrivals LEFT JOIN clock USING (wave))
SELECT *, sum(events) OVER (PARTITION BY idsite ORDER BY days_late) / sum(events) OVER (PARTITION BY idsite) AS arrived
FROM (SELECT *, count(*) AS events FROM delays GROUP BY ALL)
