SELECT column_name, sum(copies)::BIGINT AS present_rows, count(text) AS distinct_values,
       max(copies) AS top_rows, distinct_values <= 1 AS is_constant,
       distinct_values / nullif(present_rows, 0) AS distinct_share
FROM (SELECT column_name, text, count(text) AS copies FROM ({{parts/history_texts}}) GROUP BY ALL)
GROUP BY column_name
