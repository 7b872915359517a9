WITH observed AS (
  SELECT coalesce(product_category, 'nan') AS box_name, txn_value AS x
  FROM raw_transactions WHERE isfinite(txn_value)
)
SELECT * RENAME (box_name AS product_category) FROM ({{parts/boxes}})
