WITH gaps AS (
  SELECT run_id, score, positives, negatives, roc_auc, abs(tp * negatives - fp * positives) AS gap
  FROM ({{roc_curve}}) JOIN ({{roc_auc_by_run}}) USING (run_id)
  WHERE positives > 0 AND negatives > 0
)
SELECT run_id,
       if(count(*) OVER (PARTITION BY run_id) = 1, 0, 2 * roc_auc - 1) AS gini,
       gap / (positives * negatives) AS ks_statistic,
       score AS ks_cutoff
FROM gaps
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY gap DESC, score DESC) = 1
