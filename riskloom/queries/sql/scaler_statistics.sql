WITH customers AS ({{customer_rfm}})
SELECT feature, is_logged, count(logged) AS customer_count, avg(logged) AS mean_value,
       stddev_pop(logged) AS deviation,
       CASE WHEN min(logged) = max(logged) THEN 1 ELSE deviation END AS divisor
FROM ({{parts/measures}}) GROUP BY feature, is_logged
