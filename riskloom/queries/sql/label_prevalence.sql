SELECT group_name, count(*) FILTER (is_member) AS customer_count,
       count(*) FILTER (is_member AND is_high_risk = 1) AS high_risk_count,
       100 * high_risk_count / nullif(customer_count, 0) AS high_risk_percent
FROM (
  SELECT 'all' AS group_name, true AS is_member, is_high_risk FROM labelled_customers
  UNION ALL
  SELECT feature, feature_value = 1, is_high_risk FROM ({{parts/labelled_features}})
  WHERE feature ^@ 'most_used_'
)
GROUP BY group_name
