-- What each usable site's rule makes of every raw identifier in the archive or the log.
SELECT i.idsite, i.identifier, s.type AS level,
       CASE WHEN identifier_map_type = 1 THEN regexp_replace(identifier, identifier_map_regex, replacement, 'g')
            ELSE coalesce(m.new_identifier, lower(trim(identifier, ' ')))
       END AS new_identifier,
       CASE WHEN identifier_map_type = 1 THEN 'regex' WHEN m.new_identifier IS NOT NULL THEN 'file' ELSE 'normalized'
       END AS method
FROM (SELECT idsite, identifier FROM identified_events UNION SELECT idsite, identifier FROM logged_item_events) i
JOIN site_rules s USING (idsite)
LEFT JOIN identifier_map_load m
    ON m.file_name = CASE WHEN identifier_map_type = 2 THEN identifier_map_filename END
   AND m.old_identifier = i.identifier
WHERE status = 'ok' AND identifier IS NOT NULL
