SELECT t.idsite, t.year, t.month, t.day,
       CASE WHEN s.status <> 'ok' THEN 'failed' WHEN count(identifier) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       count(DISTINCT identifier) AS documents,
       coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(outlinks), 0)::BIGINT AS outlinks,
       coalesce(sum(downloads), 0)::BIGINT AS downloads, coalesce(sum(conversions), 0)::BIGINT AS conversions
FROM (SELECT DISTINCT idsite, year, month, day FROM period_grid WHERE month IS NOT NULL AND NOT dry_run) t
JOIN site_rules s USING (idsite)
LEFT JOIN (SELECT * FROM month_documents UNION ALL BY NAME SELECT * FROM day_documents) d
    ON d.idsite = t.idsite AND d.year = t.year AND d.month = t.month AND d.day IS NOT DISTINCT FROM t.day
GROUP BY t.idsite, t.year, t.month, t.day, s.status
