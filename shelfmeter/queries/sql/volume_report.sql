SELECT idsite, year(server_time)::INT AS year, month(server_time)::INT AS month,
       count(*) AS events, count(*) * 8 AS cells
FROM stored_events
SEMI JOIN site_sources USING (idsite)
GROUP BY ALL
