WITH compared AS (
    SELECT idvisit, any_value(visit_total_actions) AS declared_actions, count(idlink_va) AS events,
           CASE WHEN count(v.idsite) = 0 THEN ['no_visit_row'] WHEN events = 0 THEN ['no_events'] ELSE [
               CASE WHEN bool_or(e.idsite <> v.idsite) THEN 'site_mismatch' END,
               CASE WHEN declared_actions IS DISTINCT FROM events THEN 'count_mismatch' END,
               CASE WHEN min(server_time) <> min(visit_first_action_time)
                      OR max(server_time) <> max(visit_last_action_time) THEN 'time_mismatch' END
           ] END AS problems
    FROM log_visits v
    FULL JOIN log_events e USING (idvisit)
    GROUP BY idvisit
)
SELECT *
FROM (SELECT idvisit, unnest(problems) AS problem, declared_actions, events FROM compared)
WHERE problem IS NOT NULL
