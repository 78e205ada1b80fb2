WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT txn_id, account_id, txn_ts, amount,
       CAST(sum(amount) OVER (PARTITION BY account_id, year(txn_ts), month(txn_ts) ORDER BY txn_ts, txn_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS mtd_amount
FROM cur
