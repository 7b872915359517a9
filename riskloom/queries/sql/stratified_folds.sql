WITH classes AS (
  SELECT is_high_risk, count(*) AS size, sum(count(*)) OVER () AS n, (n + 4) // 5 AS places
  FROM labelled_customers GROUP BY is_high_risk
),
quotas AS (
  SELECT is_high_risk, size,
         places * size // n
           + (row_number() OVER (ORDER BY places * size % n DESC, is_high_risk)
              <= places - sum(places * size // n) OVER ())::INTEGER AS held_out
  FROM classes
),
ranked AS (
  SELECT customer_id, is_high_risk, size - held_out AS kept,
         row_number() OVER (PARTITION BY is_high_risk ORDER BY md5('42:' || customer_id)) - held_out
           AS place
  FROM labelled_customers JOIN quotas USING (is_high_risk)
)
SELECT customer_id, is_high_risk, CASE WHEN place > 0 THEN 'train' ELSE 'test' END AS split_name,
       CASE WHEN place > 2 * kept // 3 THEN 2 WHEN place > kept // 3 THEN 1
            WHEN place > 0 THEN 0 END AS fold_no
FROM ranked
