WITH active AS (
    SELECT idsite, idvisitor, date_trunc('month', visit_first_action_time)::DATE AS start,
           min(start) OVER (PARTITION BY idsite, idvisitor) AS cohort_month
    FROM judged_visits
    WHERE is_human
),
cohorts AS (
    SELECT idsite, cohort_month, date_diff('month', cohort_month, start)::INT AS months_later,
           count(DISTINCT idvisitor) AS visitors
    FROM active
    GROUP BY ALL
)
SELECT *, first(visitors) OVER (PARTITION BY idsite, cohort_month ORDER BY months_later) AS cohort_size,
       visitors / cohort_size AS retention
FROM cohorts
