WITH winners AS (
  FROM transaction_feed WHERE transaction_id IS NOT NULL
  QUALIFY feed_offset = max(feed_offset) OVER (PARTITION BY transaction_id)
)
SELECT *, NULL::BIGINT AS feed_offset, 'kept' AS change_kind
FROM raw_transactions ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT * EXCLUDE delivered_at,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM raw_transactions)
            THEN 'updated' ELSE 'inserted' END AS change_kind
FROM winners
