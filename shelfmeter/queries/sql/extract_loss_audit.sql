SELECT e.idsite, server_time::DATE AS event_date,
       CASE WHEN idaction_url IS NULL THEN 'no_action_id' WHEN idaction IS NULL THEN 'unknown_action'
            WHEN name IS NULL THEN 'null_name' WHEN ends_with(name, '.pdf.jpg') THEN 'thumbnail'
            WHEN v.idvisit IS NULL THEN 'no_visit'
            WHEN visit_last_action_time::DATE <> server_time::DATE THEN 'other_day' ELSE 'usable' END AS outcome,
       count(*) AS events, count(DISTINCT e.idvisit) AS visits
FROM log_events e
LEFT JOIN log_actions ON idaction = idaction_url
LEFT JOIN log_visits v ON v.idvisit = e.idvisit AND v.idsite = e.idsite
GROUP BY ALL
