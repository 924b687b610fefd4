SELECT * EXCLUDE (request) FROM decoded_requests
