SELECT * EXCLUDE received_at FROM ({{serve_request_stream}})
