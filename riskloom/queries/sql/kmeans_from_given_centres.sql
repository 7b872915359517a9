WITH points AS (
  SELECT customer_id, [recency, frequency, total_value, avg_value] AS point FROM labelled_customers
),
fitted AS ({{parts/lloyd}})
SELECT customer_id, cluster_no, squared_distance, (SELECT iterations FROM fitted) AS round_count
FROM ({{parts/nearest}})
