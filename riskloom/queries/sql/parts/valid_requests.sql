SELECT request_id FROM ({{validate_requests}}) WHERE outcome = 'ok'
