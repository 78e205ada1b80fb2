SELECT txn_id, ingested_at, amount,
       CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 0 THEN 'refund' WHEN amount < 50 THEN 'small'
            WHEN amount < 500 THEN 'medium' ELSE 'large' END AS band
FROM card_txns
