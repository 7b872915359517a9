WITH {{parts/history_clusters}}
SELECT CASE WHEN risk_rank = 1 THEN 'high' WHEN risk_rank > 1 THEN 'low' ELSE 'unlabelled' END
         AS risk_group,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (fraud_result = 1) AS fraud_customers,
       count(*) AS row_count, count(*) FILTER (fraud_result = 1) AS fraud_rows,
       fraud_rows / nullif(count(fraud_result), 0) AS fraud_rate
FROM raw_transactions LEFT JOIN ranked_customers USING (customer_id)
GROUP BY risk_group
