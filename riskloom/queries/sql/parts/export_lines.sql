-- Each export line with its fields, its file's header names, and an outcome unless it is a record.
WITH split AS (
  SELECT *,
         CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),')]
         END AS fields
  FROM export_lines
)
SELECT *, first_value(fields) OVER file AS names,
       CASE WHEN row_number() OVER file = 1 THEN 'header'
            WHEN line_text IN ('', first_value(line_text) OVER file) THEN 'skipped'
            WHEN len(fields) IS DISTINCT FROM len(first_value(fields) OVER file) THEN 'bad_shape'
       END AS shape_outcome
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
