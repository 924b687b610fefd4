-- The registry with each site's status. The replacement is respelled for DuckDB, which knows groups by number
-- only. Regexes are judged by DuckDB's engine, so this covers the syntax that it shares with Python.
WITH parsed AS (
    SELECT *,
           regexp_extract_all(regexp_replace(identifier_map_regex, '\\.|\[(?:\\.|[^\]])*\]|\(\?[^P]', '', 'g'),
                              '\((?:\?P<(\w+)>)?', 1) AS group_names,
           regexp_extract_all(identifier_map_replace, '(?s)\\g<\w+>|\\.|.') AS tokens
    FROM site_sources
),
numbered AS (
    SELECT *,
           list_transform(tokens, lambda token: CASE
               WHEN regexp_matches(token, '^\\(\d|g<\d+>)$') THEN regexp_extract(token, '\d+')::INT
               WHEN starts_with(token, '\g<') THEN coalesce(list_position(group_names, token[4:-2]), 100)
           END) AS groups_used
    FROM parsed
)
SELECT idsite, type, identifier_map_type, identifier_map_regex, identifier_map_filename,
       array_to_string(list_transform(tokens, lambda token, i: coalesce('\' || groups_used[i], token)), '')
           AS replacement,
       CASE WHEN identifier_map_type = 1
                 AND (identifier_map_replace IS NULL OR try(regexp_matches('', identifier_map_regex)) IS NULL
                      OR list_max(groups_used) > len(group_names)) THEN 'bad_regex'
            WHEN identifier_map_type IS DISTINCT FROM 2 THEN 'ok'
            WHEN regexp_full_match(coalesce(identifier_map_filename, ''), '[\s\v\x85\pZ]*') THEN 'no_map_name'
            WHEN file_ok IS NULL THEN 'map_missing'
            WHEN NOT file_ok THEN 'map_malformed'
            ELSE 'ok'
       END AS status
FROM numbered
LEFT JOIN (SELECT file_name, bool_and(len(string_split(line, ',')) = 2) AS file_ok FROM map_lines GROUP BY ALL)
    ON file_name = identifier_map_filename
