WITH customers AS ({{parts/updated_rfm}})
SELECT * EXCLUDE is_scored FROM ({{parts/customer_scores}})
