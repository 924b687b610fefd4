WITH flows AS (
    SELECT year, coalesce(upper(country), 'XX') AS item_country,
           coalesce(upper(nullif(visitor_country, '')), 'XX') AS visitor_country,
           sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
           sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions
    FROM usage_by_item_country
    LEFT JOIN item_country USING (idsite, year, month, identifier)
    GROUP BY ALL
)
SELECT *, downloads / nullif(sum(downloads) OVER (PARTITION BY year, item_country), 0) AS download_share,
       nullif(item_country, 'XX') = nullif(visitor_country, 'XX') AS domestic
FROM flows
