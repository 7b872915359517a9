-- The three money series.
SELECT CASE WHEN amount > 0 THEN 'debit' ELSE 'credit' END AS series_name, amount AS x
FROM raw_transactions WHERE isfinite(amount) AND amount <> 0
UNION ALL
SELECT 'log_value', log10(txn_value)
FROM raw_transactions WHERE isfinite(txn_value) AND txn_value > 0
