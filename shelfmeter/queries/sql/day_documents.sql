-- The totals of the daily documents.
WITH items AS (
    SELECT idsite, year, month, day, identifier, min(idvisit) AS first_visit,
           count(*) FILTER (list_contains(types, 1)) AS views,
           count(*) FILTER (list_contains(types, 2)) AS outlinks,
           count(*) FILTER (list_contains(types, 3)) AS downloads,
           count(*) FILTER (list_contains(types, 1) AND list_has_any(types, [2, 3])) AS conversions
    FROM (
        SELECT idsite, year, month, day, idvisit, identifier, list(action_type) AS types
        FROM identified_events
        WHERE NOT is_asset
        GROUP BY ALL
    )
    JOIN judged_visits USING (idsite, year, month, day, idvisit)
    WHERE is_human
    GROUP BY ALL
)
SELECT idsite, year, month, day, new_identifier AS identifier, views, outlinks, downloads, conversions
FROM items i
JOIN identifier_remap USING (idsite, identifier)
QUALIFY row_number() OVER (PARTITION BY idsite, year, month, day, new_identifier
                           ORDER BY i.identifier <> new_identifier DESC, first_visit DESC, i.identifier DESC) = 1
