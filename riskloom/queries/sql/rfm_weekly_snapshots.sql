SELECT snapshot_at, customer_id,
       floor((epoch(snapshot_at) - epoch(max(paid_at))) / 86400)::BIGINT AS recency,
       count(*) AS frequency, coalesce(sum(txn_value), 0) AS total_value,
       avg(txn_value) AS avg_value
FROM (
  SELECT *, TIMESTAMP '2018-12-20' - to_weeks(unnest(range(12))::INTEGER) AS snapshot_at
  FROM ({{parts/usable_history}})
)
WHERE customer_id IS NOT NULL AND paid_at <= snapshot_at
GROUP BY snapshot_at, customer_id
