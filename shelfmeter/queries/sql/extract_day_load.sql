SELECT 'events' AS dataset, idsite, year, month, day, idlink_va AS row_id, idvisit,
       action_type, action_url, action_url_prefix
FROM extracted_events
UNION ALL
SELECT 'visits', idsite, year, month, day, idvisit, idvisit, NULL, NULL, NULL
FROM day_visits
