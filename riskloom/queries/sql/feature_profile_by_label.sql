SELECT feature, is_high_risk, count(x) AS customer_count, {{parts/statistics}}
FROM (SELECT *, feature_value AS x FROM ({{parts/labelled_features}}))
GROUP BY feature, is_high_risk
