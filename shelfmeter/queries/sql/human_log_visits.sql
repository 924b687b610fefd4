-- The log's visits that pass the standard robot rule.
SELECT *
FROM log_visits
WHERE visit_total_actions <= 10
   OR (visit_total_actions < 100
       AND (epoch_us(visit_last_action_time) - epoch_us(visit_first_action_time)) / 1e6 / visit_total_actions > 2)
