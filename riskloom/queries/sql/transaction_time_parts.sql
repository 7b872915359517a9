SELECT customer_id, provider_id, product_category, channel_id, amount, txn_value,
       paid_at AS transaction_start_time, pricing_strategy, fraud_result,
       hour(paid_at)::INTEGER AS txn_hour, day(paid_at)::INTEGER AS txn_day,
       month(paid_at)::INTEGER AS txn_month
FROM (SELECT *, {{parts/valid_time}} AS paid_at FROM raw_transactions)
