WITH transactions AS (FROM raw_transactions),
snapshot AS (SELECT TIMESTAMP '2018-12-20' AS instant)
FROM ({{parts/rfm}})
