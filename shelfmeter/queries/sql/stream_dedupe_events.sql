SELECT DISTINCT idlink_va, idvisit, idsite, server_time, action_type, action_url FROM stored_events
