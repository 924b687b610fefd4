-- Every non-blank request line, stripped, with its decoded fields.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS request
    FROM request_lines
    WHERE request <> ''
),
fields AS (
    SELECT file_name, line_no, generate_subscripts(parts, 1) AS position, unnest(parts) AS field
    FROM (SELECT *, string_split(regexp_extract(request, '(?s)\?(.*)', 1), '&') AS parts FROM lines)
),
latest AS (
    SELECT file_name, line_no, split_part(field, '=', 1) AS name,
           arg_max(replace(regexp_extract(field, '(?s)=(.*)', 1), '+', ' '), position) AS encoded
    FROM fields
    GROUP BY ALL
),
parameters AS (
    SELECT file_name, line_no,
           map(list(name), list(CASE WHEN regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{2})+')
                                     THEN try(url_decode(encoded)) END)) AS p
    FROM latest
    GROUP BY ALL
),
slots AS (
    SELECT *, CASE WHEN json_valid(p['cvar']) THEN json_extract(p['cvar'], '$.*') END AS entries,
           CASE WHEN list_bool_and(list_transform(entries, lambda e: json_type(e, '$[*]') = ['VARCHAR', 'VARCHAR']))
                THEN list_transform(entries, lambda e: json_extract_string(e, '$[*]')) END AS pairs
    FROM parameters
)
SELECT file_name, line_no, request,
       CASE WHEN regexp_full_match(p['idsite'], '[0-9]{1,18}') THEN p['idsite']::BIGINT END AS idsite,
       CASE WHEN regexp_full_match(p['cdt'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND p['cdt'] >= '0001'
            THEN try_strptime(p['cdt'], '%Y-%m-%d %H:%M:%S') END AS request_time,
       p['_id'] AS visitor_id, p['url'] AS url, p['action_name'] AS action_name, p['urlref'] AS referrer,
       p['ua'] AS user_agent, p['cip'] AS client_ip,
       CASE WHEN p['download'] IS NOT NULL THEN 3 WHEN p['link'] IS NOT NULL THEN 2 ELSE 1 END AS action_type,
       list_filter(pairs, lambda pair: pair[1] = 'oaipmhID')[1][2] AS identifier,
       list_filter(pairs, lambda pair: pair[1] = 'repositoryID')[1][2] AS repository_id,
       list_filter(pairs, lambda pair: pair[1] = 'countryID')[1][2] AS country,
       idsite IS NOT NULL AND request_time IS NOT NULL AND url IS NOT NULL AS valid
FROM lines
JOIN slots USING (file_name, line_no)
