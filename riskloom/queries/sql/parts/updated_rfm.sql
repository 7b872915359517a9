-- The customer table of the history with the feed merged in, at the later snapshot.
WITH transactions AS ({{upsert_transaction_feed}}),
snapshot AS (SELECT TIMESTAMP '2019-01-07' AS instant)
FROM ({{parts/rfm}})
