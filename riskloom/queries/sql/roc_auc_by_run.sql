WITH predictions AS (FROM holdout_predictions) FROM ({{parts/roc_auc}})
