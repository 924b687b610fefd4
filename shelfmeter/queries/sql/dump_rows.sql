-- The three-valued tuples of all complete, well-formed INSERT statements, with their place in the dumps.
WITH started AS (
    SELECT *, max(line_no) FILTER (regexp_matches(line, '^INSERT INTO `[^`]+` VALUES'))
                  OVER (PARTITION BY file_name ORDER BY line_no) AS first_line
    FROM dump_lines
),
bounded AS (
    SELECT *, min(line_no) FILTER (ends_with(line, ');')) OVER (PARTITION BY file_name, first_line) AS last_line
    FROM started
),
statements AS (
    SELECT file_name, first_line,
           regexp_replace(string_agg(line, chr(10) ORDER BY line_no),
                          '(?s)^INSERT INTO `[^`]+` VALUES|(''(?:[^''\\]|\\.)*'')|[\s\v\x85\pZ]', '\1', 'g') AS body
    FROM bounded
    WHERE line_no BETWEEN first_line AND last_line
    GROUP BY ALL
),
tuples AS (
    SELECT file_name, first_line, generate_subscripts(found, 1) AS position,
           regexp_extract_all(unnest(found), '(?s)''(?:[^''\\]|\\.)*''|[^''(),]+') AS quoted
    FROM (SELECT *, regexp_extract_all(body, '(?s)\((?:''(?:[^''\\]|\\.)*''|[^''()])*\)') AS found FROM statements)
    WHERE regexp_full_match(regexp_replace(body, '(?s)''(?:[^''\\]|\\.)*''|[^''(),;\\]+', 'v', 'g'),
                            '\(v(,v)*\)(,\(v(,v)*\))*;')
)
SELECT file_name, first_line, position, 'oai:dnet:' || plain[2] AS identifier, coalesce(plain[3], '') AS record
FROM (
    SELECT *, list_transform(quoted, lambda text: CASE
                  WHEN starts_with(text, '''') THEN regexp_replace(text[2:-2], '(?s)\\(.)', '\1', 'g')
                  ELSE nullif(text, 'NULL')
              END) AS plain
    FROM tuples
)
WHERE len(plain) = 3 AND plain[2] IS NOT NULL
