WITH pairs AS (
    SELECT idsite, year, month,
           min(epoch_us(server_time) - epoch_us(first_view))
               FILTER (action_type = 3 AND server_time >= first_view) / 1e6
               AS delay
    FROM (
        SELECT *, min(server_time) FILTER (action_type = 1)
                      OVER (PARTITION BY idsite, year, month, idvisit, identifier) AS first_view
        FROM clean_events
    )
    WHERE identifier IS NOT NULL AND first_view IS NOT NULL
    GROUP BY idsite, year, month, idvisit, identifier
)
SELECT idsite, year, month, count(*) AS viewed, count(delay) AS downloaded,
       list(delay ORDER BY delay NULLS LAST)[(downloaded + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay NULLS LAST)[(9 * downloaded + 9) // 10] AS p90_seconds
FROM pairs
GROUP BY idsite, year, month
