WITH transactions AS (FROM transaction_feed),
snapshot AS (SELECT TIMESTAMP '2019-01-07' AS instant),
customers AS ({{parts/rfm}})
FROM ({{parts/encoded}})
