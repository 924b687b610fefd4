-- The monthly documents with one row per visitor country. Their id is a hash that SQL does not have.
SELECT idsite, year, month, new_identifier AS identifier, visitor_country, views, outlinks, downloads, conversions
FROM usage_by_item_country
JOIN identifier_remap USING (idsite, identifier)
ANTI JOIN (SELECT * FROM identifier_collisions WHERE NOT wins) USING (idsite, year, month, identifier)
