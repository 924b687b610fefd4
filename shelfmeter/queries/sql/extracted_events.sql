-- The log's events as every load files them.
SELECT e.*, a.type AS action_type, a.name AS action_url, a.url_prefix AS action_url_prefix,
       year(server_time)::INT AS year, month(server_time)::INT AS month, day(server_time)::INT AS day
FROM log_events e
JOIN log_actions a ON a.idaction = e.idaction_url
WHERE right(a.name, 8) <> '.pdf.jpg'
