WITH items AS (
    SELECT idsite, year::BIGINT AS year, (month + 2) // 3 AS quarter, visitor_country, identifier,
           sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
           sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions
    FROM month_documents
    GROUP BY ALL
)
SELECT idsite, year, quarter, visitor_country, count(*) AS items,
       sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
       sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions,
       first(identifier ORDER BY i.downloads DESC, identifier) FILTER (i.downloads > 0) AS top_identifier
FROM items i
GROUP BY ALL
