SELECT file_name, count(*) AS lines, count(*) FILTER (request IS NULL) AS blank,
       count(*) FILTER (valid AND registered) AS tracked,
       count(request) - count(*) FILTER (valid AND registered) AS invalid,
       max(request_time) FILTER (valid AND registered) AS last_request_time
FROM request_lines
LEFT JOIN decoded_requests USING (file_name, line_no)
LEFT JOIN (SELECT idsite, true AS registered FROM site_sources) USING (idsite)
GROUP BY ALL
