SELECT idlink_va, idvisit, idsite, year, month, day, server_time, action_type, action_url, action_url_prefix
FROM extracted_events
