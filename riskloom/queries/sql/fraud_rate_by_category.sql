SELECT column_name, coalesce(text, 'nan') AS value_text, count(*) AS row_count,
       count(fraud_result) AS reviewed_rows, count(*) FILTER (fraud_result = 1) AS fraud_rows,
       fraud_rows / nullif(reviewed_rows, 0) AS fraud_rate,
       coalesce(sum(txn_value) FILTER (fraud_result = 1), 0) AS fraud_value
FROM (
  SELECT *,
         unnest(['product_category', 'channel_id', 'pricing_strategy', 'provider_id'])
           AS column_name,
         unnest([product_category, channel_id, pricing_strategy::VARCHAR, provider_id]) AS text
  FROM ({{parts/usable_history}})
)
GROUP BY column_name, value_text
