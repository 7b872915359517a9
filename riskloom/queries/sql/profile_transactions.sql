SELECT info.*, summary.mean_value, summary.median_value, value_text AS top_value,
       row_count AS top_rows, outlier_rows
FROM ({{column_info}}) info
LEFT JOIN ({{numeric_summary}}) summary USING (column_name)
LEFT JOIN (FROM ({{top_categories}}) WHERE rank_no = 1) USING (column_name)
LEFT JOIN ({{box_statistics}}) USING (column_name)
