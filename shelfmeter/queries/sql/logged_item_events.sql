-- The extracted events of registered sites that name an item and are not assets.
SELECT e.*, CASE WHEN s.type = 'R' THEN custom_var_v1 ELSE custom_var_v6 END AS identifier
FROM extracted_events e
JOIN site_sources s USING (idsite)
WHERE identifier IS NOT NULL
  AND NOT regexp_matches(lower(right(action_url, 9)), '^.\.[a-z]{3}\.(jpg|png)$|^\.jpeg\.(jpg|png)$')
