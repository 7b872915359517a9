WITH transactions AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM raw_transactions),
numbers AS ({{parts/numbers}})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_rows,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation
FROM numbers a JOIN numbers b USING (row_no) GROUP BY ALL
