WITH ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(own) OVER best_first AS so_far,
           sum(own) OVER site AS total, count(*) OVER site AS n
    FROM (SELECT idsite, year, identifier, sum(downloads) AS own FROM usage_by_item GROUP BY ALL)
    WINDOW site AS (PARTITION BY idsite, year), best_first AS (PARTITION BY idsite, year ORDER BY own DESC, identifier)
)
SELECT idsite, year, n AS items, total::BIGINT AS downloads,
       sum(own * (n + 1 - 2 * place)) / nullif(n * total, 0) AS gini,
       min(place) FILTER (total > 0 AND 2 * so_far >= total) AS items_for_half,
       count(*) FILTER (own >= place) AS h_index
FROM ranked
GROUP BY idsite, year, n, total
