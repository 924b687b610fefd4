SELECT file_name, (place + 99) // 100 AS batch_no, count(*)::INT AS request_count,
       list(request ORDER BY line_no) AS requests
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place FROM decoded_requests)
GROUP BY ALL
