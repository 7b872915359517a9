WITH types AS (SELECT column_name, inferred_type FROM ({{infer_csv_schema}})),
cells AS (
  SELECT column_name, inferred_type, text,
         CASE WHEN inferred_type <> 'string' THEN number END AS x,
         CASE inferred_type WHEN 'string' THEN coalesce(text, 'nan')
                            WHEN 'bigint' THEN coalesce(whole::VARCHAR, 'nan') END AS label
  FROM (
    SELECT file_name, line_no, unnest((SELECT list(column_name) FROM types)) AS column_name
    FROM ({{parts/export_lines}}) WHERE shape_outcome IS NULL
  )
  JOIN types USING (column_name)
  LEFT JOIN ({{parts/export_fields}}) USING (file_name, line_no, column_name)
),
observed AS (SELECT column_name AS box_name, x FROM cells WHERE inferred_type <> 'string'),
tops AS (
  SELECT column_name, label AS top_value, count(*) AS top_rows
  FROM cells WHERE label IS NOT NULL GROUP BY column_name, label
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_rows DESC, label) = 1
)
FROM (
  SELECT column_name, inferred_type, count(*) AS total_rows,
         count(*) - count(text) AS missing_rows, {{parts/statistics}}
  FROM cells GROUP BY column_name, inferred_type
)
LEFT JOIN (SELECT box_name AS column_name, outlier_rows FROM ({{parts/boxes}})) USING (column_name)
LEFT JOIN tops USING (column_name)
