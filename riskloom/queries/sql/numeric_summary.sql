SELECT column_name, count(x) AS value_count, {{parts/statistics}}
FROM ({{parts/history_numbers}}) GROUP BY column_name
