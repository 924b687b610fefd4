SELECT idsite, year, month, idlink_va, idvisit, server_time, action_type, identifier, item_country
FROM identified_events
SEMI JOIN (SELECT * FROM judged_visits WHERE is_human) USING (idsite, year, month, idvisit)
WHERE NOT is_asset
