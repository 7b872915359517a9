WITH customers AS ({{customer_rfm}})
SELECT feature, count(x) AS customer_count, {{parts/statistics}}
FROM (SELECT feature, measure AS x FROM ({{parts/measures}})) GROUP BY feature
