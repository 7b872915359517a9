SELECT time_part, part_value, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(txn_value), 0) AS total_value, avg(txn_value) AS avg_value
FROM (
  SELECT *, unnest(['hour', 'day', 'month']) AS time_part,
         unnest([hour(paid_at), day(paid_at), month(paid_at)])::INTEGER AS part_value
  FROM ({{parts/usable_history}}) WHERE paid_at IS NOT NULL
)
GROUP BY time_part, part_value
