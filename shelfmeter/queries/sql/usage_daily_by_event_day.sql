SELECT idsite, event_date, identifier,
       count(*) FILTER (list_contains(types, 1)) AS views,
       count(*) FILTER (list_contains(types, 2)) AS outlinks,
       count(*) FILTER (list_contains(types, 3)) AS downloads,
       count(*) FILTER (list_contains(types, 1) AND list_has_any(types, [2, 3])) AS conversions
FROM (
    SELECT idsite, server_time::DATE AS event_date, identifier, idvisit, list(action_type) AS types
    FROM logged_item_events
    SEMI JOIN human_log_visits USING (idsite, idvisit)
    GROUP BY ALL
)
GROUP BY ALL
