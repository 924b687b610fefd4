SELECT idsite, year, referer_type, config_device_type, count(DISTINCT idvisit) AS visits,
       sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
       sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions,
       sum(f.conversions) / nullif(sum(f.views), 0) AS conversion_rate
FROM facts f
GROUP BY ALL
