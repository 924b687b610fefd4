WITH uses AS (
    SELECT 'month' AS load, idsite, year, month, identifier, list(action_type) AS types
    FROM logged_item_events
    SEMI JOIN month_visits USING (idsite, year, month, idvisit)
    SEMI JOIN human_log_visits USING (idvisit)
    GROUP BY idsite, year, month, idvisit, identifier
    UNION ALL
    SELECT 'day', idsite, year, month, identifier, list(action_type)
    FROM logged_item_events
    SEMI JOIN day_visits USING (idsite, year, month, day, idvisit)
    SEMI JOIN human_log_visits USING (idvisit)
    GROUP BY idsite, year, month, day, idvisit, identifier
),
flags AS (
    SELECT *, load = 'month' AS monthly, list_contains(types, 1) AS viewed, list_contains(types, 2) AS followed,
           list_contains(types, 3) AS downloaded, viewed AND (followed OR downloaded) AS converted
    FROM uses
)
SELECT idsite, year, month, identifier,
       count(*) FILTER (monthly AND viewed) AS month_views,
       count(*) FILTER (NOT monthly AND viewed) AS day_views,
       count(*) FILTER (monthly AND followed) AS month_outlinks,
       count(*) FILTER (NOT monthly AND followed) AS day_outlinks,
       count(*) FILTER (monthly AND downloaded) AS month_downloads,
       count(*) FILTER (NOT monthly AND downloaded) AS day_downloads,
       count(*) FILTER (monthly AND converted) AS month_conversions,
       count(*) FILTER (NOT monthly AND converted) AS day_conversions
FROM flags
GROUP BY ALL
HAVING [month_views, month_outlinks, month_downloads, month_conversions]
    <> [day_views, day_outlinks, day_downloads, day_conversions]
