WITH transactions AS (FROM transaction_feed)
SELECT make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date, column_name,
       count(x) AS value_count, count(*) - count(x) AS missing_rows, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM ({{parts/numbers}}) GROUP BY delivery_date, column_name
