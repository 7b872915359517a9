-- Needs: transactions, and snapshot (instant). Gives the unscaled customer table.
WITH payments AS (FROM ({{parts/usable}}) WHERE customer_id IS NOT NULL),
counted AS (
  SELECT *,
         count(channel_id) OVER (PARTITION BY customer_id, channel_id) AS channel_rows,
         count(product_category) OVER (PARTITION BY customer_id, product_category) AS category_rows,
         count(pricing_strategy) OVER (PARTITION BY customer_id, pricing_strategy) AS pricing_rows
  FROM payments
)
SELECT customer_id,
       count(paid_at) AS frequency,
       coalesce(sum(txn_value), 0) AS total_value,
       avg(txn_value) AS avg_value,
       coalesce(stddev_samp(amount), 0) AS std_amount,
       coalesce(sum(amount), 0) AS total_amount,
       coalesce(first(channel_id ORDER BY channel_rows DESC, channel_id), 'Missing')
         AS most_used_channel,
       coalesce(first(product_category ORDER BY category_rows DESC, product_category), 'Missing')
         AS most_used_category,
       coalesce(first(pricing_strategy ORDER BY pricing_rows DESC, pricing_strategy)::VARCHAR,
                'Missing') AS most_used_pricing,
       floor((epoch((SELECT instant FROM snapshot)) - epoch(max(paid_at))) / 86400)::BIGINT
         AS recency
FROM counted
GROUP BY customer_id
