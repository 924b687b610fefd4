SELECT 'visits' AS dataset, idsite, year, month, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(coalesce(actions, 0))::BIGINT AS kept_actions
FROM (
    SELECT idsite, year, month, idvisit, count(*) AS copies,
           last(visit_total_actions ORDER BY visit_last_action_time, visit_total_actions NULLS FIRST) AS actions
    FROM stored_visits
    GROUP BY ALL
)
GROUP BY ALL
UNION ALL
SELECT 'events', idsite, year, month, count(*), count(DISTINCT idlink_va), NULL
FROM stored_events
GROUP BY ALL
