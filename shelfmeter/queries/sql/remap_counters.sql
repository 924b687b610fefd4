WITH maps AS (
    SELECT idsite, count(*) AS map_size
    FROM site_sources
    JOIN identifier_map_load ON file_name = identifier_map_filename
    WHERE identifier_map_type = 2
    GROUP BY ALL
)
SELECT idsite, year, month, count(*) AS identifiers_before, count(DISTINCT new_identifier) AS identifiers_after,
       count(*) FILTER (identifier <> new_identifier) AS changed, map_size,
       CASE WHEN map_size IS NOT NULL THEN count(*) FILTER (method = 'file') END AS map_hits
FROM usage_by_item
JOIN identifier_remap USING (idsite, identifier)
LEFT JOIN maps USING (idsite)
GROUP BY idsite, year, month, map_size
