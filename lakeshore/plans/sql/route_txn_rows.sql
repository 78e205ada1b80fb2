WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT txn_id, channel, CASE WHEN channel IN ('pos', 'online') THEN 'card' WHEN channel = 'atm' THEN 'cash'
                             WHEN channel = 'transfer' THEN 'transfer' ELSE 'other' END AS route
FROM cur
