SELECT column_name, column_no, data_type, count(*) AS total_rows,
       count(*) - count(text) AS missing_rows, count(text) AS present_rows
FROM ({{parts/history_texts}})
JOIN (
  SELECT column_name, (row_number() OVER ())::INTEGER AS column_no,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END
           AS data_type
  FROM (DESCRIBE raw_transactions)
) USING (column_name)
GROUP BY ALL
