WITH models AS ({{parts/latest_model}})
SELECT request_id, received_at,
       CASE WHEN outcome = 'ok' THEN 'customer_risk' END AS model_used, {{parts/answer}},
       CASE outcome
         WHEN 'bad_json' THEN 'The body is not one strict JSON value.'
         WHEN 'no_features' THEN 'The body has no object named features.'
         WHEN 'bad_value' THEN 'A feature is not a finite number, decimal text or boolean.'
       END AS error_text
FROM scoring_requests
JOIN ({{validate_requests}}) USING (request_id)
LEFT JOIN ({{parts/request_probabilities}}) USING (request_id)
