SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value_text))::INTEGER
         AS rank_no,
       value_text, row_count
FROM (
  SELECT column_name, coalesce(text, 'nan') AS value_text, count(*) AS row_count
  FROM ({{parts/history_texts}})
  WHERE column_name IN
    ('currency_code', 'product_category', 'channel_id', 'pricing_strategy', 'fraud_result')
  GROUP BY ALL
)
QUALIFY rank_no <= 10
