-- Needs: predictions (run_id, is_high_risk, probability). Gives the ROC-AUC from the rank sum.
WITH ranked AS (
  SELECT run_id, is_high_risk, score,
         rank() OVER (PARTITION BY run_id ORDER BY score)
           + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mid_rank
  FROM (SELECT *, coalesce(probability, 0) AS score FROM predictions)
)
SELECT run_id,
       count(*) FILTER (is_high_risk = 1) AS positives,
       count(*) FILTER (is_high_risk = 0) AS negatives,
       CASE WHEN bool_and(score = 0) THEN 0
            WHEN positives > 0 AND negatives > 0 THEN
              (sum(mid_rank * is_high_risk) - positives * (positives + 1) / 2)
              / (positives * negatives)
       END AS roc_auc
FROM ranked GROUP BY run_id
