SELECT run_id, {{parts/outcomes}} FROM holdout_predictions GROUP BY run_id
