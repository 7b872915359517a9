WITH counted AS (
  SELECT *,
         count(customer_id) OVER (PARTITION BY account_id, customer_id) AS customer_rows,
         count(provider_id) OVER (PARTITION BY account_id, provider_id) AS provider_rows
  FROM ({{parts/usable_history}}) WHERE account_id IS NOT NULL
)
SELECT account_id, count(transaction_id) AS transaction_count, max(paid_at) AS last_time,
       coalesce(sum(txn_value), 0) AS total_value, coalesce(sum(amount), 0) AS total_amount,
       avg(txn_value) AS avg_value, stddev_samp(txn_value) AS std_value,
       coalesce(first(customer_id ORDER BY customer_rows DESC, customer_id), 'Missing')
         AS main_customer,
       coalesce(first(provider_id ORDER BY provider_rows DESC, provider_id), 'Missing')
         AS main_provider
FROM counted GROUP BY account_id
