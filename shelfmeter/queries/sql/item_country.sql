SELECT idsite, year, month, identifier,
       last(item_country ORDER BY server_time, idlink_va) AS country,
       count(DISTINCT item_country) AS countries_seen
FROM clean_events
WHERE identifier IS NOT NULL AND item_country <> ''
GROUP BY ALL
