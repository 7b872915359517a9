-- Each labelled feature's bin edges: its distinct deciles, or 0 for an indicator.
SELECT feature,
       CASE WHEN feature ^@ 'most_used_' THEN [0.0::DOUBLE]
            ELSE list_distinct([sorted[1 + j * (len(sorted) - 1) // 10] FOR j IN range(1, 10)])
       END AS edges
FROM (
  SELECT feature, list(feature_value ORDER BY feature_value) AS sorted
  FROM ({{parts/labelled_features}}) GROUP BY feature
)
