SELECT idsite, idvisit, count(*) AS actions, min(server_time) AS first_time, max(server_time) AS last_time,
       actions <= 10 OR (actions < 100 AND (epoch_us(last_time) - epoch_us(first_time)) / 1e6 / actions > 2) AS is_human
FROM log_events
GROUP BY idsite, idvisit
