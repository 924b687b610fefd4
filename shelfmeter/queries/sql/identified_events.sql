-- Stored events of registered sites with their raw identifier and item country, and whether they are assets.
SELECT e.*,
       CASE WHEN s.type = 'R' THEN custom_var_v1 ELSE custom_var_v6 END AS identifier,
       CASE WHEN s.type IS DISTINCT FROM 'L' THEN country_iso
            WHEN length(custom_var_v2) > 2 THEN left(custom_var_v2, 2)
       END AS item_country,
       coalesce(regexp_matches(lower(right(action_url, 9)), '^.\.[a-z]{3}\.(jpg|png)$|^\.jpeg\.(jpg|png)$'), false)
           AS is_asset
FROM stored_events e
JOIN site_sources s USING (idsite)
