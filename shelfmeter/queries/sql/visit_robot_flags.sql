SELECT idsite, year, month, day, idvisit, visit_total_actions, total_time, avg_action_time, is_human
FROM judged_visits
