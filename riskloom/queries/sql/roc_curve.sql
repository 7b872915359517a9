SELECT DISTINCT run_id, score,
       (sum(is_high_risk) OVER so_far)::BIGINT AS tp,
       (sum(1 - is_high_risk) OVER so_far)::BIGINT AS fp,
       tp / nullif(sum(is_high_risk) OVER run, 0) AS true_positive_rate,
       fp / nullif(sum(1 - is_high_risk) OVER run, 0) AS false_positive_rate,
       tp / (tp + fp) AS precision_score
FROM (SELECT *, coalesce(probability, 0) AS score FROM holdout_predictions)
WINDOW run AS (PARTITION BY run_id), so_far AS (PARTITION BY run_id ORDER BY score DESC)
