WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT account_id, abs(amount) AS abs_amount, count(*) AS occurrences
FROM cur WHERE amount IS NOT NULL GROUP BY ALL HAVING count(*) % 2 = 1
