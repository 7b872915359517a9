-- Needs: transactions. Adds column_name and x, a finite double or null, per numeric column.
SELECT * REPLACE (CASE WHEN isfinite(x) THEN x END AS x)
FROM (
  SELECT *,
         unnest(['country_code', 'amount', 'txn_value', 'pricing_strategy', 'fraud_result'])
           AS column_name,
         unnest([country_code, amount, txn_value, pricing_strategy, fraud_result]::DOUBLE[]) AS x
  FROM transactions
)
