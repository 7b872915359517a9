WITH {{parts/history_clusters}},
later_customers AS ({{parts/updated_rfm}}),
later_distances AS (
  SELECT customer_id, unnest([0, 1, 2]) AS cluster_no, unnest(distances) AS distance
  FROM (WITH customers AS (FROM later_customers), points AS ({{parts/points}}) {{parts/nearest}})
),
later_ranks AS (
  SELECT customer_id, first(risk_rank ORDER BY distance, cluster_no) AS later_rank
  FROM later_distances JOIN ranks USING (cluster_no) GROUP BY customer_id
)
SELECT coalesce(risk_rank, 0) AS rank_before, coalesce(later_rank, 0) AS rank_after,
       count(*) AS customer_count
FROM (SELECT customer_id FROM customers UNION SELECT customer_id FROM later_customers)
LEFT JOIN ranked_customers USING (customer_id)
LEFT JOIN later_ranks USING (customer_id)
GROUP BY ALL
