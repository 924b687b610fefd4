-- The different valid requests with a visitor, each with the number of its visit.
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY idsite, visitor_id ORDER BY request_time)::INT AS visit_no
FROM (
    SELECT *, coalesce(request_time > INTERVAL 30 MINUTE
                           + lag(request_time) OVER (PARTITION BY idsite, visitor_id ORDER BY request_time), true)
                  AS opens
    FROM (SELECT DISTINCT * EXCLUDE (file_name, line_no) FROM decoded_requests WHERE valid AND visitor_id IS NOT NULL)
)
