SELECT customer_id,
       max(feature_value) FILTER (feature_no = 1) AS recency,
       max(feature_value) FILTER (feature_no = 2) AS frequency,
       max(feature_value) FILTER (feature_no = 3) AS total_value,
       max(feature_value) FILTER (feature_no = 4) AS avg_value,
       max(feature_value) FILTER (feature_no = 5) AS std_amount,
       max(feature_value) FILTER (feature_no = 6) AS total_amount,
       max(feature_no) FILTER (feature_value = 1 AND feature ^@ 'most_used_channel_')
         AS channel_feature_no,
       max(feature_no) FILTER (feature_value = 1 AND feature ^@ 'most_used_category_')
         AS category_feature_no,
       max(feature_no) FILTER (feature_value = 1 AND feature ^@ 'most_used_pricing_')
         AS pricing_feature_no
FROM ({{feed_features_from_saved_stages}}) GROUP BY customer_id
