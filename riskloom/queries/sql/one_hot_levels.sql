WITH customers AS ({{customer_rfm}})
SELECT source_column, level_text, source_column || '_' || level_text AS feature,
       (6 + row_number() OVER (
          ORDER BY source_no,
                   CASE WHEN source_no = 3 THEN try_cast(level_text AS INTEGER) END NULLS LAST,
                   level_text))::INTEGER AS feature_no,
       count(*) AS customer_count
FROM ({{parts/customer_levels}}) GROUP BY source_column, source_no, level_text
