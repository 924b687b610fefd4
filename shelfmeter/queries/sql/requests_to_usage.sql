WITH humans AS (
    SELECT *
    FROM requests_to_visits
    WHERE visit_total_actions <= 10
       OR (visit_total_actions < 100
           AND epoch(visit_last_action_time - visit_first_action_time) / visit_total_actions > 2)
)
SELECT idsite, year, month, identifier,
       count(*) FILTER (list_contains(types, 1)) AS views,
       count(*) FILTER (list_contains(types, 2)) AS outlinks,
       count(*) FILTER (list_contains(types, 3)) AS downloads,
       count(*) FILTER (list_contains(types, 1) AND list_has_any(types, [2, 3])) AS conversions
FROM (
    SELECT idsite, year(request_time)::INT AS year, month(request_time)::INT AS month, identifier,
           visitor_id, visit_no, list(action_type) AS types
    FROM visit_requests
    SEMI JOIN humans USING (idsite, visitor_id, visit_no)
    SEMI JOIN site_sources USING (idsite)
    WHERE identifier IS NOT NULL
      AND NOT regexp_matches(lower(right(url, 9)), '^.\.[a-z]{3}\.(jpg|png)$|^\.jpeg\.(jpg|png)$')
    GROUP BY ALL
)
GROUP BY ALL
