SELECT idsite, lower(regexp_extract(regexp_extract(action_url, '^[^?#]*'), '\.([^./]*)$', 1)) AS suffix,
       count(*) AS events, count(DISTINCT action_url) AS urls,
       count(*) FILTER (regexp_matches(lower(right(action_url, 9)), '^.\.[a-z]{3}\.(jpg|png)$|^\.jpeg\.(jpg|png)$'))
           AS dropped
FROM (SELECT DISTINCT idlink_va, idsite, action_url FROM stored_events WHERE action_type = 3)
GROUP BY ALL
