WITH outcomes AS (
    SELECT idsite, year, month,
           CASE WHEN any_human IS NULL THEN 'no_visit' WHEN NOT any_human THEN 'robot' WHEN is_asset THEN 'asset'
                WHEN identifier IS NULL THEN 'no_identifier' WHEN action_type IN (1, 2, 3) THEN 'counted'
                ELSE 'no_metric' END AS outcome
    FROM identified_events
    LEFT JOIN (SELECT idsite, year, month, idvisit, bool_or(is_human) AS any_human FROM judged_visits GROUP BY ALL)
        USING (idsite, year, month, idvisit)
    UNION ALL
    SELECT idsite, year, month, 'unknown_site' FROM stored_events ANTI JOIN site_sources USING (idsite)
)
SELECT *, events / sum(events) OVER (PARTITION BY idsite, year, month) AS share
FROM (SELECT idsite, year, month, outcome, count(*) AS events FROM outcomes GROUP BY ALL)
