-- Needs: customers. Gives their features in long form, under the history's preprocessing.
SELECT customer_id, feature, feature_no, (logged - mean_value) / divisor AS feature_value
FROM ({{parts/measures}}) JOIN ({{scaler_statistics}}) USING (feature)
UNION ALL
SELECT customer_id, feature, feature_no, (own.level_text = fitted.level_text)::DOUBLE
FROM ({{parts/customer_levels}}) own JOIN ({{one_hot_levels}}) fitted USING (source_column)
