SELECT idsite, year, month, identifier, new_identifier,
       count(*) OVER (PARTITION BY idsite, year, month, new_identifier) AS group_size, first_visit,
       row_number() OVER (PARTITION BY idsite, year, month, new_identifier
                          ORDER BY identifier <> new_identifier DESC, first_visit DESC, identifier DESC) = 1 AS wins,
       views, outlinks, downloads, conversions
FROM usage_by_item
JOIN (SELECT idsite, year, month, identifier, min(idvisit) AS first_visit FROM facts GROUP BY ALL)
    USING (idsite, year, month, identifier)
JOIN identifier_remap USING (idsite, identifier)
QUALIFY group_size > 1
