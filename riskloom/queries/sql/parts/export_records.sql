-- Each export record with its typed values and its outcome.
WITH records AS (
  SELECT file_name, line_no,
         map(list(column_name), list(text)) AS texts,
         bool_or(text IS NOT NULL AND CASE
           WHEN column_name IN ('amount', 'txn_value') THEN number IS NULL
           WHEN column_name IN ('country_code', 'pricing_strategy', 'fraud_result')
             THEN try_cast(whole AS INTEGER) IS NULL
           ELSE false END) AS has_bad_number,
         any_value(text) FILTER (column_name = 'transaction_start_time') AS transaction_start_time
  FROM ({{parts/export_fields}}) GROUP BY file_name, line_no
)
SELECT *, {{parts/valid_time}} AS paid_at,
       CASE WHEN has_bad_number THEN 'bad_number'
            WHEN transaction_start_time IS NOT NULL AND paid_at IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS outcome
FROM records
