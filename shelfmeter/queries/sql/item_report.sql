WITH grains AS (SELECT unnest(['year', 'month', 'day']) AS grain),
uses AS (
    SELECT grain, idsite, year, CASE WHEN grain <> 'year' THEN month END AS month,
           CASE WHEN grain = 'day' THEN day END AS day, idvisit, list(action_type) AS types
    FROM identified_events, grains
    WHERE identifier = 'oai:acervo07.example:7007/42' AND NOT is_asset
    GROUP BY ALL
)
SELECT grain, u.idsite, u.year, u.month, u.day,
       count(*) FILTER (list_contains(types, 1)) AS views,
       count(*) FILTER (list_contains(types, 2)) AS outlinks,
       count(*) FILTER (list_contains(types, 3)) AS downloads,
       count(*) FILTER (list_contains(types, 1) AND list_has_any(types, [2, 3])) AS conversions
FROM uses u
JOIN judged_visits v USING (idsite, year, idvisit)
WHERE v.is_human AND coalesce(u.month = v.month, true) AND coalesce(u.day = v.day, true)
GROUP BY ALL
