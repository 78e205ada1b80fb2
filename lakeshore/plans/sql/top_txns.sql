WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, txn_id) AS INTEGER) AS position, txn_id, account_id, amount
FROM cur WHERE amount IS NOT NULL ORDER BY amount DESC, txn_id LIMIT 10
