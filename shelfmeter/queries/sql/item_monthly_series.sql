WITH months AS (
    SELECT idsite, identifier,
           unnest(generate_series(min(make_date(year, month, 1)),
                                  (SELECT max(make_date(year, month, 1)) FROM usage_by_item),
                                  INTERVAL 1 MONTH)) AS start
    FROM usage_by_item
    GROUP BY idsite, identifier
),
series AS (
    SELECT idsite, identifier, year, month, coalesce(views, 0) AS views, coalesce(downloads, 0) AS downloads
    FROM (SELECT *, year(start)::INT AS year, month(start)::INT AS month FROM months)
    LEFT JOIN usage_by_item USING (idsite, identifier, year, month)
)
SELECT *, sum(downloads) OVER (PARTITION BY idsite, identifier ORDER BY year, month)::BIGINT AS total_downloads,
       avg(downloads) OVER (PARTITION BY idsite, identifier ORDER BY year, month ROWS 2 PRECEDING) AS avg_downloads_3m
FROM series
