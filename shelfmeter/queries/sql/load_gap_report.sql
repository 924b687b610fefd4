WITH gaps AS (
    SELECT idsite, min(event_date) AS gap_start, max(event_date) AS gap_end, count(*)::INT AS days,
           bool_or(event_date > last_busy_date) AS ongoing
    FROM (SELECT *, sum(events) OVER (PARTITION BY idsite ORDER BY event_date) AS events_so_far FROM site_days)
    WHERE events = 0
    GROUP BY idsite, events_so_far
)
SELECT g.*, count(DISTINCT idvisit) AS visits
FROM gaps g
LEFT JOIN stored_visits v ON v.idsite = g.idsite AND visit_last_action_time::DATE BETWEEN gap_start AND gap_end
GROUP BY ALL
