WITH models AS ({{parts/latest_model}})
SELECT customer_id, model_name AS model_used, model_version, {{parts/answer}}
FROM ({{parts/labelled_probabilities}}) JOIN models USING (model_id)
