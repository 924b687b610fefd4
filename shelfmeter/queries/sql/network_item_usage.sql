SELECT year, identifier, count(DISTINCT idsite) AS sites,
       sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
       sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions,
       coalesce(sum(u.views) FILTER (type = 'R'), 0)::BIGINT AS repository_views,
       coalesce(sum(u.views) FILTER (type = 'N'), 0)::BIGINT AS national_views,
       coalesce(sum(u.views) FILTER (type = 'L'), 0)::BIGINT AS regional_views,
       first(idsite ORDER BY site_views DESC, idsite) AS top_site
FROM (SELECT *, sum(views) OVER (PARTITION BY idsite, year, identifier) AS site_views FROM usage_remapped_sum) u
JOIN site_sources USING (idsite)
WHERE identifier <> ''
GROUP BY ALL
