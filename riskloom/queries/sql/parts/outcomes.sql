-- Aggregates over is_high_risk and predicted_class.
count(*) FILTER (is_high_risk = 1 AND predicted_class = 1) AS tp,
count(*) FILTER (is_high_risk = 0 AND predicted_class = 1) AS fp,
count(*) FILTER (is_high_risk = 1 AND predicted_class = 0) AS fn,
count(*) FILTER (is_high_risk = 0 AND predicted_class = 0) AS tn,
(tp + tn) / count(*) AS accuracy,
tp / greatest(tp + fp, 1) AS precision_score,
tp / greatest(tp + fn, 1) AS recall_score,
2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
