SELECT idsite, 'usage-' || idsite AS index_name, count(DISTINCT (year, month, identifier)) AS documents,
       ceil(documents / 10000)::BIGINT AS bulk_requests, count(*) AS country_entries,
       sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
       sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions
FROM month_documents
GROUP BY idsite
