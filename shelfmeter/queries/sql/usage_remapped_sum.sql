WITH countries AS (
    SELECT idsite, year, month, new_identifier, last(item_country ORDER BY server_time, idlink_va) AS country
    FROM clean_events
    JOIN identifier_remap USING (idsite, identifier)
    WHERE item_country <> ''
    GROUP BY ALL
)
SELECT idsite, year, month, new_identifier AS identifier, count(*) AS raw_identifiers,
       coalesce(country, 'XX') AS country,
       sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
       sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions
FROM usage_by_item
JOIN identifier_remap USING (idsite, identifier)
LEFT JOIN countries USING (idsite, year, month, new_identifier)
GROUP BY ALL
