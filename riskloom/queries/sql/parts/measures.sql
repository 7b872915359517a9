-- Needs: customers. Gives the six measures in long form, before and after the logarithm.
WITH stacked AS (
  SELECT customer_id,
         unnest(['recency', 'frequency', 'total_value', 'avg_value', 'std_amount', 'total_amount'])
           AS feature,
         unnest([1, 2, 3, 4, 5, 6]) AS feature_no,
         unnest([recency, frequency, total_value, avg_value, std_amount, total_amount]::DOUBLE[])
           AS measure
  FROM customers
)
SELECT *,
       feature IN ('frequency', 'total_value', 'avg_value') AS is_logged,
       CASE WHEN NOT is_logged THEN measure WHEN measure > -1 THEN ln(1 + measure) END AS logged
FROM stacked
