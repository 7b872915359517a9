SELECT transaction_id, customer_id, column_name, x AS outlier_value,
       CASE WHEN x < low_fence THEN 'low' ELSE 'high' END AS side
FROM ({{parts/history_numbers}}) JOIN ({{box_statistics}}) USING (column_name)
WHERE x < low_fence OR x > high_fence
