WITH transactions AS (FROM transaction_feed)
SELECT feed_offset, column_name, transaction_id, customer_id, x AS outlier_value,
       CASE WHEN x < low_fence THEN 'low' ELSE 'high' END AS side,
       CASE WHEN x < low_fence THEN low_fence ELSE high_fence END AS fence
FROM ({{parts/numbers}}) JOIN ({{box_statistics}}) USING (column_name)
WHERE x < low_fence OR x > high_fence
