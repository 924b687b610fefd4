SELECT idsite, date_trunc('hour', server_time) AS hour_start, count(*) AS events, count(DISTINCT idvisit) AS visits
FROM log_events
GROUP BY ALL
