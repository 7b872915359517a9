SELECT column_name, missing_rows, missing_rows / total_rows AS missing_share,
       (row_number() OVER (ORDER BY missing_rows DESC, column_name))::INTEGER AS rank_no
FROM ({{column_info}}) WHERE missing_rows > 0
