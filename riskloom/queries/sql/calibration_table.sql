SELECT run_id, least(9, floor(10 * probability))::INTEGER AS band_no, count(*) AS row_count,
       count(*) FILTER (is_high_risk = 1) AS high_risk_rows, avg(probability) AS mean_probability,
       high_risk_rows / row_count AS observed_rate
FROM holdout_predictions WHERE probability IS NOT NULL GROUP BY run_id, band_no
