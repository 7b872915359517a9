-- Common table expressions that cluster and rank the customers of the history.
customers AS ({{customer_rfm}}),
points AS ({{parts/points}}),
fitted AS ({{parts/lloyd}}),
clusters AS ({{parts/nearest}}),
ranks AS (
  SELECT cluster_no, count(*) AS customer_count, avg(recency) AS mean_recency,
         avg(frequency) AS mean_frequency, avg(total_value) AS mean_total_value,
         (row_number() OVER (ORDER BY avg(recency) DESC, avg(frequency), avg(total_value),
                             cluster_no))::INTEGER AS risk_rank
  FROM customers JOIN clusters USING (customer_id) GROUP BY cluster_no
),
ranked_customers AS (SELECT customer_id, risk_rank FROM clusters JOIN ranks USING (cluster_no))
