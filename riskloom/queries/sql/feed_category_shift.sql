WITH texts AS (
  SELECT *, false AS is_new FROM ({{parts/history_texts}})
  UNION ALL
  SELECT *, true FROM (WITH transactions AS (FROM transaction_feed) {{parts/texts}})
)
SELECT column_name, coalesce(text, 'nan') AS value_text,
       count(*) FILTER (NOT is_new) AS history_rows, count(*) FILTER (is_new) AS feed_rows,
       history_rows / (SELECT nullif(count(*), 0) FROM raw_transactions) AS history_share,
       feed_rows / (SELECT nullif(count(*), 0) FROM transaction_feed) AS feed_share,
       history_rows = 0 AS is_unseen
FROM texts
WHERE column_name IN ('channel_id', 'product_category', 'pricing_strategy')
GROUP BY column_name, value_text
