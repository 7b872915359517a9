-- The answer for a probability.
(probability > 0.5)::INTEGER AS predicted_class,
round_even(probability, 4) AS high_risk_probability,
CASE WHEN probability > 0.5 THEN 'High Risk' WHEN probability <= 0.5 THEN 'Low Risk' END
  AS risk_status
