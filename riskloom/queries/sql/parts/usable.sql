-- Needs: transactions. Adds paid_at, and turns non-finite money into null.
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount,
                  CASE WHEN isfinite(txn_value) THEN txn_value END AS txn_value),
       {{parts/valid_time}} AS paid_at
FROM transactions
