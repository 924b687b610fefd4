SELECT idsite, year, month, type AS level,
       CASE WHEN s.status <> 'ok' THEN 'failed' WHEN count(identifier) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       count(DISTINCT identifier) AS documents,
       coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(outlinks), 0)::BIGINT AS outlinks,
       coalesce(sum(downloads), 0)::BIGINT AS downloads, coalesce(sum(conversions), 0)::BIGINT AS conversions
FROM (SELECT *, 2024 AS year, unnest(range(1, 13))::INT AS month FROM site_rules) s
LEFT JOIN month_documents USING (idsite, year, month)
GROUP BY idsite, year, month, type, s.status
