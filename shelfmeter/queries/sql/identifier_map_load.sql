WITH lines AS (
    SELECT file_name, line_no,
           list_transform(string_split(line, ','),
                          lambda side: regexp_replace(side, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS sides,
           bool_and(len(string_split(line, ',')) = 2) OVER (PARTITION BY file_name) AS file_ok
    FROM map_lines
)
SELECT file_name, sides[1] AS old_identifier, arg_max(sides[2], line_no) AS new_identifier,
       count(*) AS definitions, file_ok
FROM lines
WHERE len(sides) = 2
GROUP BY ALL
