SELECT idlink_va, idvisit, idsite, server_time, location_country AS visitor_country,
       idvisit IN (SELECT idvisit FROM human_log_visits) AS is_human
FROM log_events
JOIN log_visits USING (idsite, idvisit)
WHERE server_time BETWEEN visit_first_action_time AND visit_last_action_time
