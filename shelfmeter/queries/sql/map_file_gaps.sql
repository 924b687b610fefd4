SELECT identifier_map_filename AS file_name, idsite, identifier, count(*) AS months,
       sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
       sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions
FROM usage_by_item
JOIN identifier_remap USING (idsite, identifier)
JOIN site_sources USING (idsite)
WHERE identifier_map_type = 2 AND method = 'normalized'
GROUP BY ALL
