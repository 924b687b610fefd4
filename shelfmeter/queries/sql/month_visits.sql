-- The log's visits as month loads file them.
SELECT *, 1 AS day
FROM log_visits
JOIN (SELECT DISTINCT idvisit, year(server_time)::INT AS year, month(server_time)::INT AS month FROM log_events)
    USING (idvisit)
