-- One row per record and header name, with the field as text, integer and decimal number.
WITH named AS (
  SELECT file_name, line_no, column_name, fields[list_position(names, column_name)] AS field
  FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM ({{parts/export_lines}}))
  WHERE shape_outcome IS NULL
)
SELECT file_name, line_no, column_name,
       CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN field END AS text,
       CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
FROM named
