WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT account_id, amount AS kth_amount FROM cur WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY amount DESC) = 3
