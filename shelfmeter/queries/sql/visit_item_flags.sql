-- What each visit did with each item, robots included.
SELECT idsite, year, month, idvisit, identifier,
       max(CASE WHEN action_type = 1 THEN 1 ELSE 0 END)::BIGINT AS views,
       max(CASE WHEN action_type = 2 THEN 1 ELSE 0 END)::BIGINT AS outlinks,
       max(CASE WHEN action_type = 3 THEN 1 ELSE 0 END)::BIGINT AS downloads,
       (views = 1 AND outlinks + downloads > 0)::BIGINT AS conversions
FROM identified_events
WHERE NOT is_asset AND identifier IS NOT NULL
GROUP BY idsite, year, month, idvisit, identifier
