SELECT run_id, threshold_percent, {{parts/outcomes}}
FROM (
  SELECT * REPLACE (
    (coalesce(probability, 0) > threshold_percent / 100)::INTEGER AS predicted_class
  )
  FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_percent FROM holdout_predictions)
)
GROUP BY run_id, threshold_percent
