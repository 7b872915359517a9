WITH transactions AS ({{upsert_transaction_feed}}),
snapshot AS (SELECT TIMESTAMP '2018-12-20' AS instant)
FROM ({{parts/rfm}})
