WITH variants AS (
    SELECT * FROM unnest([5, 10, 20]) a(free_actions), unnest([50, 100, 200]) b(action_limit),
                  unnest([1, 2, 5]) c(min_seconds)
),
per_visit AS (
    SELECT idsite, year, month, idvisit,
           sum(views)::BIGINT AS views, sum(outlinks)::BIGINT AS outlinks,
           sum(downloads)::BIGINT AS downloads, sum(conversions)::BIGINT AS conversions
    FROM visit_item_flags
    GROUP BY ALL
),
humans AS (
    SELECT *
    FROM judged_visits
    LEFT JOIN per_visit USING (idsite, year, month, idvisit), variants
    WHERE visit_total_actions <= free_actions OR (visit_total_actions < action_limit AND avg_action_time > min_seconds)
)
SELECT free_actions, action_limit, min_seconds, idsite, count(idvisit) AS human_visits,
       coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(outlinks), 0)::BIGINT AS outlinks,
       coalesce(sum(downloads), 0)::BIGINT AS downloads, coalesce(sum(conversions), 0)::BIGINT AS conversions
FROM (SELECT * FROM variants, site_sources)
LEFT JOIN humans USING (free_actions, action_limit, min_seconds, idsite)
GROUP BY ALL
