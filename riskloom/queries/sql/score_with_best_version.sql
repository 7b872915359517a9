WITH models AS (FROM model_versions WHERE model_name = 'customer_risk'),
predictions AS (SELECT *, model_id AS run_id FROM ({{parts/labelled_probabilities}})),
best AS (
  SELECT model_id, model_name AS model_used, model_version, roc_auc AS test_auc,
         lead(model_version) OVER best_first AS runner_up_version,
         lead(roc_auc) OVER best_first AS runner_up_auc,
         model_version = max(model_version) OVER () AS is_latest
  FROM ({{parts/roc_auc}}) JOIN models ON model_id = run_id
  WINDOW best_first AS (ORDER BY roc_auc DESC NULLS LAST, model_type, model_version DESC)
  QUALIFY row_number() OVER best_first = 1
)
SELECT customer_id, best.* EXCLUDE (model_id), {{parts/answer}}
FROM predictions JOIN best USING (model_id)
