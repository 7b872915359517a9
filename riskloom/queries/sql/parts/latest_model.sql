FROM model_versions WHERE model_name = 'customer_risk' ORDER BY model_version DESC LIMIT 1
