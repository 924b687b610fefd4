WITH mapping AS (
    SELECT identifier, last(record ORDER BY file_name, first_line, position) AS target
    FROM dump_rows
    WHERE record <> ''
    GROUP BY ALL
)
SELECT idsite, year, coalesce(target, identifier) AS record, target IS NOT NULL AS mapped,
       count(DISTINCT identifier) AS identifiers,
       sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
       sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions
FROM usage_by_item
LEFT JOIN mapping USING (identifier)
WHERE starts_with(identifier, 'oai:dnet:')
GROUP BY ALL
