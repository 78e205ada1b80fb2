WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT txn_id, account_id, amount,
       lag(amount) OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS prev_amount,
       lead(amount) OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS next_amount
FROM cur
