WITH steps AS (
    SELECT DISTINCT idsite, year, month, idvisit, server_time, idlink_va,
           CASE WHEN action_type = 8 THEN lower(trim(action_url, ' ')) END AS word
    FROM identified_events
    SEMI JOIN clean_events USING (idlink_va)
    WHERE action_type = 3 OR word <> ''
), searches AS (
    SELECT idsite, year, max(word) AS term, count(*) - 1 AS led_to
    FROM (
        SELECT *, count(word) OVER (PARTITION BY idsite, year, month, idvisit ORDER BY server_time, idlink_va) AS number
        FROM steps
    )
    WHERE number > 0
    GROUP BY idsite, year, month, idvisit, number
)
SELECT idsite, year, term, count(*) AS searches, count(*) FILTER (led_to > 0) AS fruitful,
       sum(led_to)::BIGINT AS downloads
FROM searches
GROUP BY ALL
