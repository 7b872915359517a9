SELECT (row_number() OVER ())::INTEGER AS row_no, *,
       (SELECT count(*) FROM raw_transactions) AS total_rows, 15 AS total_columns
FROM (FROM raw_transactions ORDER BY ALL NULLS LAST LIMIT 5)
