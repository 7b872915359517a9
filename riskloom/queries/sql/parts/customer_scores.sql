-- Needs: customers. Gives the latest model's answer, or nulls for a customer with a null feature.
WITH models AS ({{parts/latest_model}}),
inputs AS (
  SELECT customer_id AS subject, feature, feature_value FROM ({{parts/encoded}})
  QUALIFY bool_and(feature_value IS NOT NULL) OVER (PARTITION BY customer_id)
)
SELECT customer_id, frequency, probability IS NOT NULL AS is_scored, {{parts/answer}}
FROM customers LEFT JOIN ({{parts/probabilities}}) ON subject = customer_id
