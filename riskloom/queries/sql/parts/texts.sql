-- Needs: transactions. Gives every value as text, null where it is null or NaN.
FROM (
  SELECT COLUMNS(*)::VARCHAR
  FROM (
    SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount + 0.0 END AS amount,
                      CASE WHEN NOT isnan(txn_value) THEN txn_value + 0.0 END AS txn_value)
    FROM transactions
  )
) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
