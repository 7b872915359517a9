WITH checked AS (
  SELECT request_id, count(*) AS names, count(feature_value) AS numbers
  FROM ({{parts/request_values}}) GROUP BY request_id
)
SELECT request_id, times_logged,
       CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(body, '$.features') IS DISTINCT FROM 'OBJECT' THEN 'no_features'
            WHEN numbers < names THEN 'bad_value'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN coalesce(names, 0)::INTEGER END AS feature_count
FROM (SELECT request_id, body, count(*) AS times_logged FROM scoring_requests GROUP BY ALL)
LEFT JOIN checked USING (request_id)
