SELECT idsite, year, month,
       CASE WHEN human IS NULL THEN 'never_stored' WHEN human THEN 'human_elsewhere' ELSE 'robot_elsewhere' END
           AS cause,
       count(DISTINCT idvisit) AS visits, sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
       sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions
FROM visit_item_flags
ANTI JOIN stored_visits USING (idsite, year, month, idvisit)
LEFT JOIN (SELECT idsite, idvisit, bool_or(is_human) AS human FROM judged_visits GROUP BY ALL) USING (idsite, idvisit)
GROUP BY ALL
