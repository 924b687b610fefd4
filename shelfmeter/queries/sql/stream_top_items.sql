WITH downloads AS (
    SELECT idsite, server_time::DATE - unnest(range(7))::INT AS window_start,
           CASE WHEN s.type = 'R' THEN custom_var_v1 ELSE custom_var_v6 END AS identifier
    FROM log_events
    JOIN site_sources s USING (idsite)
    JOIN log_actions a ON idaction = idaction_url
    WHERE a.type = 3 AND NOT regexp_matches(lower(right(name, 9)), '^.\.[a-z]{3}\.(jpg|png)$|^\.jpeg\.(jpg|png)$')
)
SELECT idsite, window_start,
       row_number() OVER (PARTITION BY idsite, window_start ORDER BY hits DESC, identifier)::INT AS position,
       identifier, hits
FROM (SELECT *, count(*) AS hits FROM downloads WHERE identifier IS NOT NULL GROUP BY ALL)
QUALIFY position <= 5
