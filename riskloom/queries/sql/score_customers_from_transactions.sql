WITH customers AS ({{customer_rfm}})
SELECT * EXCLUDE frequency FROM ({{parts/customer_scores}})
