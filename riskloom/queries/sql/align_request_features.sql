WITH wanted AS (
  SELECT request_id, generate_subscripts(names, 1)::INTEGER AS feature_no, unnest(names) AS feature
  FROM (
    SELECT request_id, (SELECT feature_names FROM ({{parts/latest_model}})) AS names
    FROM ({{parts/valid_requests}})
  )
)
SELECT request_id, feature_no, feature, feature_value IS NOT NULL AS was_given,
       coalesce(feature_value, 0) AS feature_value
FROM wanted LEFT JOIN ({{parts/request_values}}) USING (request_id, feature)
