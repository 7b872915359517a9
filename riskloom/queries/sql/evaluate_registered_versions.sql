WITH models AS (FROM model_versions),
predictions AS (
  SELECT *, model_id AS run_id, (probability > 0.5)::INTEGER AS predicted_class
  FROM ({{parts/labelled_probabilities}})
)
SELECT model_name, model_version, model_type, tp + fp + fn + tn AS customer_count,
       accuracy, precision_score, recall_score, f1_score, roc_auc,
       model_version = max(model_version) OVER (PARTITION BY model_name) AS is_latest,
       row_number() OVER (
         PARTITION BY model_name ORDER BY roc_auc DESC NULLS LAST, model_version DESC
       ) = 1 AS is_best
FROM (SELECT run_id, {{parts/outcomes}} FROM predictions GROUP BY run_id)
JOIN ({{parts/roc_auc}}) USING (run_id)
JOIN models ON model_id = run_id
