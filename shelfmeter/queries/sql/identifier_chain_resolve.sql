WITH RECURSIVE walks AS (
    SELECT file_name, old_identifier, old_identifier AS reached, [old_identifier] AS path, false AS cyclic
    FROM identifier_map_load
    UNION ALL
    SELECT w.file_name, w.old_identifier, m.new_identifier, list_append(path, m.new_identifier),
           list_contains(path, m.new_identifier)
    FROM walks w
    JOIN identifier_map_load m ON m.file_name = w.file_name AND m.old_identifier = w.reached
    WHERE NOT cyclic AND m.new_identifier <> m.old_identifier
)
SELECT file_name, old_identifier, CASE WHEN NOT cyclic THEN reached END AS final_identifier,
       CASE WHEN NOT cyclic THEN len(path) - 1 END AS hops, cyclic
FROM walks
QUALIFY row_number() OVER (PARTITION BY file_name, old_identifier ORDER BY len(path) DESC) = 1
