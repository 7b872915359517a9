-- The instant in transaction_start_time, or null if the text is malformed.
CASE WHEN regexp_full_match(transaction_start_time,
                            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
      AND transaction_start_time NOT LIKE '0000%'
     THEN try_strptime(transaction_start_time, '%Y-%m-%dT%H:%M:%SZ') END
