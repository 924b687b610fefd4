WITH months AS (SELECT unnest(range(1, 13))::INT AS month),
days AS (SELECT unnest(range(1, 32))::INT AS day),
run_months AS (
    SELECT *
    FROM batch_runs, months
    WHERE run_date IS NULL AND month BETWEEN coalesce(from_month, 1) AND coalesce(to_month, 12)
),
periods AS (
    SELECT run_id, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
    FROM (SELECT *, try_cast(run_date AS DATE) AS date FROM batch_runs)
    WHERE regexp_full_match(run_date, '\d{4}-\d{2}-\d{2}') AND year(date) >= 1
    UNION ALL
    SELECT run_id, year, NULL, NULL FROM batch_runs WHERE run_date IS NULL AND from_month = 0 AND to_month = 0
    UNION ALL
    SELECT run_id, year, month, NULL FROM run_months WHERE from_day IS NULL
    UNION ALL
    SELECT run_id, year, month, day
    FROM run_months, days
    WHERE day BETWEEN from_day AND coalesce(to_day, 31) AND day <= day(last_day(make_date(year, month, 1)))
)
SELECT r.run_id, s.idsite, p.year, p.month, p.day, s.type AS level, r.dry_run
FROM batch_runs r
JOIN periods p USING (run_id), site_sources s
WHERE CASE WHEN r.idsite IS NOT NULL THEN s.idsite = r.idsite
           ELSE coalesce(s.idsite >= from_site, true) AND coalesce(s.idsite <= to_site, true)
                AND NOT coalesce(list_contains(exclude_sites, s.idsite), false)
      END
