WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT txn_id, account_id, amount,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY amount DESC NULLS LAST, txn_id) AS INTEGER) AS row_no,
       CAST(rank() OVER (PARTITION BY account_id ORDER BY amount DESC NULLS LAST) AS INTEGER) AS amount_rank,
       CAST(dense_rank() OVER (PARTITION BY account_id ORDER BY amount DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM cur
