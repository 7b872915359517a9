SELECT file_name, coalesce(shape_outcome, outcome) AS outcome,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM ({{parts/export_lines}}) LEFT JOIN ({{parts/export_records}}) USING (file_name, line_no)
GROUP BY ALL
