WITH observed AS (
  SELECT column_name AS box_name, x FROM ({{parts/history_numbers}})
  WHERE column_name IN ('amount', 'txn_value')
)
SELECT * RENAME (box_name AS column_name) FROM ({{parts/boxes}})
