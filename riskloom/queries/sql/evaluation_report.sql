SELECT run_id, session_id, model_type,
       coalesce(array_to_string(
         [entry.param || '=' || coalesce(entry.setting, 'None') FOR entry IN list_sort(params)], ';'
       ), '') AS params_text,
       coalesce(tp + fp + fn + tn, 0) AS test_rows,
       accuracy, precision_score, recall_score, f1_score, roc_auc
FROM training_runs
LEFT JOIN ({{classification_metrics}}) USING (run_id)
LEFT JOIN ({{roc_auc_by_run}}) USING (run_id)
