SELECT customer_id,
       count(*) FILTER (amount > 0) AS debit_rows,
       count(*) FILTER (amount < 0) AS credit_rows,
       count(*) FILTER (amount IS NULL OR amount = 0) AS other_rows,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS debit_total,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS credit_total,
       avg(amount) FILTER (amount > 0) AS avg_debit,
       avg(amount) FILTER (amount < 0) AS avg_credit
FROM ({{parts/usable_history}}) WHERE customer_id IS NOT NULL GROUP BY customer_id
