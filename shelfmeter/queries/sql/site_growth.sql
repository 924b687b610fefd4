WITH months AS (
    SELECT idsite, year, month, year * 12 + month AS number, sum(downloads)::BIGINT AS downloads, count(*) AS items,
           count(*) FILTER (year * 12 + month = debut) AS new_items
    FROM (SELECT *, min(year * 12 + month) OVER (PARTITION BY idsite, identifier) AS debut FROM usage_by_item)
    GROUP BY ALL
)
SELECT m.* EXCLUDE (number), m.downloads / nullif(last_month.downloads, 0) - 1 AS month_change,
       m.downloads / nullif(last_year.downloads, 0) - 1 AS year_change
FROM months m
LEFT JOIN months last_month ON last_month.idsite = m.idsite AND last_month.number = m.number - 1
LEFT JOIN months last_year ON last_year.idsite = m.idsite AND last_year.number = m.number - 12
