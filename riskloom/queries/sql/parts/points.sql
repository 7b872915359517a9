-- Needs: customers. Gives the scaled point of each customer that has no null feature.
SELECT customer_id, list(feature_value ORDER BY feature_no)[1:4] AS point
FROM ({{parts/encoded}})
GROUP BY customer_id
HAVING bool_and(feature_value IS NOT NULL)
