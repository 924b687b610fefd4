-- The log's visits as day loads file them.
SELECT *, year(visit_last_action_time)::INT AS year, month(visit_last_action_time)::INT AS month,
       day(visit_last_action_time)::INT AS day
FROM log_visits
