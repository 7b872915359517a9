WITH models AS (
  FROM model_versions WHERE model_name = 'customer_risk' AND model_type = 'logistic'
  ORDER BY model_version DESC LIMIT 1
),
terms AS (
  SELECT unnest(feature_names) AS feature, unnest(weights) AS weight,
         generate_subscripts(weights, 1) AS place
  FROM models
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY weight * feature_value DESC, place)
       )::INTEGER AS reason_no,
       feature, feature_value, weight * feature_value AS contribution
FROM ({{parts/labelled_features}})
JOIN terms USING (feature)
JOIN ({{parts/labelled_probabilities}}) USING (customer_id)
WHERE probability > 0.5 AND weight * feature_value > 0
QUALIFY reason_no <= 3
