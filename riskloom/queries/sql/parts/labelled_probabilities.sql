-- Needs: models. Gives each model's probability for each labelled customer.
WITH inputs AS (
  SELECT customer_id AS subject, feature, feature_value FROM ({{parts/labelled_features}})
)
SELECT model_id, customer_id, is_high_risk, probability
FROM ({{parts/probabilities}}) JOIN labelled_customers ON subject = customer_id
