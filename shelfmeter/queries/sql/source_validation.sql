SELECT idsite, coalesce(status, 'unknown_site') AS status, coalesce(event_rows, 0) AS event_rows
FROM site_rules
FULL JOIN (SELECT idsite, count(*) AS event_rows FROM stored_events GROUP BY ALL) USING (idsite)
