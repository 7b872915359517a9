SELECT file_name,
       texts['transaction_id'] AS transaction_id,
       texts['batch_id'] AS batch_id,
       texts['account_id'] AS account_id,
       texts['subscription_id'] AS subscription_id,
       texts['customer_id'] AS customer_id,
       texts['currency_code'] AS currency_code,
       try_cast(texts['country_code'] AS INTEGER) AS country_code,
       texts['provider_id'] AS provider_id,
       texts['product_category'] AS product_category,
       texts['channel_id'] AS channel_id,
       try_cast(texts['amount'] AS DOUBLE) AS amount,
       try_cast(texts['txn_value'] AS DOUBLE) AS txn_value,
       paid_at AS transaction_start_time,
       try_cast(texts['pricing_strategy'] AS INTEGER) AS pricing_strategy,
       try_cast(texts['fraud_result'] AS INTEGER) AS fraud_result
FROM ({{parts/export_records}})
WHERE outcome = 'accepted'
