WITH bins AS (
  SELECT feature, len([e FOR e IN edges IF e < feature_value])::INTEGER AS bin_no,
         min(feature_value) AS min_value, max(feature_value) AS max_value,
         count(*) FILTER (is_high_risk = 0) AS low_risk_count,
         count(*) FILTER (is_high_risk = 1) AS high_risk_count
  FROM ({{parts/labelled_features}}) JOIN ({{parts/feature_edges}}) USING (feature)
  GROUP BY feature, bin_no
),
shares AS (
  SELECT *,
         (2 * low_risk_count + 1) / sum(2 * low_risk_count + 1) OVER (PARTITION BY feature) AS g,
         (2 * high_risk_count + 1) / sum(2 * high_risk_count + 1) OVER (PARTITION BY feature) AS b
  FROM bins
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe,
       sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
