SELECT scope, span, CASE WHEN scope <> 'network' THEN type END AS level,
       CASE WHEN scope = 'site' THEN idsite END AS idsite,
       CASE WHEN span <> 'all' THEN year END AS year, CASE WHEN span = 'month' THEN month END AS month,
       count(DISTINCT idvisit) AS visits, count(DISTINCT identifier) AS items,
       sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
       sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions
FROM facts
JOIN site_sources USING (idsite),
     unnest(['network', 'level', 'site']) a(scope), unnest(['all', 'year', 'month']) b(span)
GROUP BY ALL
