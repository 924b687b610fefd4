SELECT idsite, year, month, identifier AS item_id,
       count(*) FILTER (list_contains(types, 1)) AS views,
       count(*) FILTER (list_contains(types, 2)) AS outlinks,
       count(*) FILTER (list_contains(types, 3)) AS downloads,
       count(*) FILTER (list_contains(types, 1) AND list_has_any(types, [2, 3])) AS conversions,
       count(*) FILTER (list_contains(types, 10)) AS interactions
FROM (
    SELECT idsite, year, month, idvisit, identifier, list(action_type) AS types
    FROM identified_events
    WHERE identifier IS NOT NULL
      AND (action_url IS NULL OR NOT regexp_matches(lower(right(action_url, 9)), '^.*\.(jpg|png|txt)$'))
    GROUP BY ALL
)
JOIN judged_visits USING (idsite, year, month, idvisit)
WHERE visit_total_actions <= 5 OR (visit_total_actions < 50 AND avg_action_time > 5 AND total_time < 7200)
GROUP BY ALL
