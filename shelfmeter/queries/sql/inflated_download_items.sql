WITH totals AS (
    SELECT idsite, year, identifier, count(DISTINCT idvisit) AS download_visits
    FROM facts
    WHERE downloads = 1
    GROUP BY ALL
),
visitors AS (
    SELECT idsite, year, identifier, idvisitor AS top_visitor, count(DISTINCT idvisit) AS top_visits
    FROM facts
    WHERE downloads = 1
    GROUP BY ALL
)
SELECT *, top_visits / download_visits AS top_share
FROM totals
JOIN visitors USING (idsite, year, identifier)
QUALIFY row_number() OVER (PARTITION BY idsite, year, identifier ORDER BY top_visits DESC, top_visitor) = 1
    AND top_visits >= 3 AND top_share > 0.5
