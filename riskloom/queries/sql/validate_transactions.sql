WITH payments AS ({{parts/usable_history}}),
different AS (SELECT DISTINCT * FROM raw_transactions),
conflicts AS (SELECT transaction_id FROM different GROUP BY transaction_id HAVING count(*) > 1),
counts AS (
  SELECT count(*) FILTER (customer_id IS NULL) AS null_customer,
         count(*) FILTER (transaction_start_time IS NULL) AS null_time,
         count(transaction_start_time) - count(paid_at) AS malformed_time,
         count(*) FILTER (paid_at > TIMESTAMP '2018-12-20') AS after_snapshot,
         count(*) FILTER (amount IS NULL) AS missing_amount,
         count(*) FILTER (txn_value IS NULL) AS missing_value,
         count(*) FILTER (txn_value < 0) AS negative_value,
         count(*) FILTER (txn_value <> abs(amount)) AS value_mismatch,
         count(*) - (SELECT count(*) FROM different) AS repeated_row,
         count(*) FILTER (transaction_id IN (FROM conflicts)) AS conflicting_id,
         count(*) AS total_rows
  FROM payments
)
SELECT rule_name, failed_rows, total_rows
FROM counts UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE total_rows)))
