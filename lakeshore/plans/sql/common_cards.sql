WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT card_no FROM cur WHERE card_no IS NOT NULL AND strftime(txn_ts, '%Y-%m') = '2024-01'
INTERSECT
SELECT card_no FROM cur WHERE card_no IS NOT NULL AND strftime(txn_ts, '%Y-%m') = '2024-02'
