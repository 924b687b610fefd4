WITH paths AS (
    SELECT idsite, year, month, list(identifier ORDER BY server_time, idlink_va) AS items
    FROM clean_events
    WHERE identifier <> ''
    GROUP BY idsite, year, month, idvisit
)
SELECT idsite, year, month, identifier,
       count(*) FILTER (identifier = items[1]) AS entrances,
       count(*) FILTER (identifier = items[-1]) AS exits,
       count(*) FILTER (list_unique(items) = 1) AS bounces
FROM (SELECT *, unnest(list_distinct([items[1], items[-1]])) AS identifier FROM paths)
GROUP BY ALL
