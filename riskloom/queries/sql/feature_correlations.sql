WITH numbers AS (
  FROM labelled_customers UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE customer_id)))
  JOIN (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE labelled_customers))
  USING (column_name)
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation,
       coalesce(abs(correlation) >= 0.5, false) AS is_strong
FROM numbers a JOIN numbers b ON a.customer_id = b.customer_id AND a.place < b.place
GROUP BY column_a, column_b
