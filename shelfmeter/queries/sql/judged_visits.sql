-- Stored visit rows with duration, pace and the verdict of the standard robot rule.
SELECT *,
       (epoch_us(visit_last_action_time) - epoch_us(visit_first_action_time)) / 1e6 AS total_time,
       CASE WHEN visit_total_actions <> 0 THEN total_time / visit_total_actions
            WHEN visit_total_actions = 0 AND total_time > 0 THEN 'infinity'::DOUBLE
            WHEN visit_total_actions = 0 AND total_time < 0 THEN '-infinity'::DOUBLE
       END AS avg_action_time,
       coalesce(visit_total_actions <= 10 OR (visit_total_actions < 100 AND avg_action_time > 2), false) AS is_human
FROM stored_visits
