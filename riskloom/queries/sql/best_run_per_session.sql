SELECT session_id, run_id, model_type, roc_auc, count(*) OVER (PARTITION BY session_id) AS run_count
FROM training_runs LEFT JOIN ({{roc_auc_by_run}}) USING (run_id)
QUALIFY row_number() OVER (
  PARTITION BY session_id
  ORDER BY roc_auc DESC NULLS LAST, model_type = 'boosted' DESC, started_at DESC, run_id DESC) = 1
