WITH compared AS (
    SELECT u.idsite, u.year, u.month, u.identifier, u.views, coalesce(sum(e.views), 0)::BIGINT AS earlier_views
    FROM usage_by_item u
    LEFT JOIN usage_by_item e
        ON e.idsite = u.idsite AND e.identifier = u.identifier
       AND e.year * 12 + e.month BETWEEN u.year * 12 + u.month - 3 AND u.year * 12 + u.month - 1
    GROUP BY ALL
)
SELECT idsite, year, month,
       row_number() OVER (PARTITION BY idsite, year, month ORDER BY 3 * views - earlier_views DESC, identifier)::INT
           AS position,
       identifier, views, earlier_views, views - earlier_views / 3 AS rise
FROM compared
WHERE views >= 3 AND 3 * views > earlier_views
QUALIFY position <= 5
