SELECT idsite, year, month, sum(copies)::BIGINT AS facts, count(*) AS unique_facts,
       sum(f.views * copies)::BIGINT AS views, sum(f.views)::BIGINT AS unique_views,
       sum(f.downloads * copies)::BIGINT AS downloads, sum(f.downloads)::BIGINT AS unique_downloads,
       count(DISTINCT idvisit) FILTER (copies > 1) AS repeated_visits, sum(copies) / count(*) AS inflation
FROM (SELECT idsite, year, month, idvisit, identifier, views, downloads, count(*) AS copies FROM facts GROUP BY ALL) f
GROUP BY ALL
