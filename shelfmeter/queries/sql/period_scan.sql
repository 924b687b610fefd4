WITH filed AS (
    SELECT idsite, year, month, day, identifier, 'events' AS dataset FROM identified_events
    UNION ALL
    SELECT idsite, year, month, day, NULL, 'visits' FROM stored_visits
)
SELECT t.idsite, t.year, t.month, t.day,
       count(*) FILTER (dataset = 'events') AS event_rows,
       count(*) FILTER (dataset = 'visits') AS visit_rows,
       count(DISTINCT identifier) AS identifiers
FROM (SELECT DISTINCT idsite, year, month, day FROM period_grid) t
LEFT JOIN filed f
    ON f.idsite = t.idsite AND f.year = t.year
   AND f.month BETWEEN coalesce(t.month, 1) AND coalesce(t.month, 12)
   AND f.day BETWEEN coalesce(t.day, 1) AND coalesce(t.day, 31)
GROUP BY ALL
