WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT txn_id, amount, row_number() OVER (ORDER BY amount DESC NULLS LAST, txn_id) AS position FROM cur
