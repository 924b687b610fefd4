SELECT idsite, visitor_id, visit_no, min(request_time) AS visit_first_action_time,
       max(request_time) AS visit_last_action_time, count(*) AS visit_total_actions
FROM visit_requests
GROUP BY ALL
