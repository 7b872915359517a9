WITH headers AS (
  SELECT column_name, count(*) AS file_count
  FROM (
    SELECT unnest(list_distinct(names)) AS column_name
    FROM ({{parts/export_lines}}) WHERE shape_outcome = 'header'
  )
  GROUP BY column_name
)
SELECT column_name, file_count,
       count(line_no) - count(text) AS null_fields,
       count(whole) AS integer_fields,
       count(number) - count(whole) AS decimal_fields,
       count(text) - count(number) AS text_fields,
       CASE WHEN text_fields > 0 THEN 'string'
            WHEN integer_fields > 0 AND decimal_fields = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM headers LEFT JOIN ({{parts/export_fields}}) USING (column_name)
GROUP BY column_name, file_count
