SELECT idsite, year, lower(regexp_extract(action_url, '^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)', 1)) AS host,
       count(DISTINCT idvisit) AS visits, count(DISTINCT identifier) AS items
FROM identified_events
SEMI JOIN clean_events USING (idlink_va)
WHERE action_type = 2
GROUP BY ALL
