WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT txn_id, account_id, amount,
       CAST(sum(amount) OVER (PARTITION BY account_id) AS DECIMAL(28,2)) AS account_total,
       max(amount) OVER (PARTITION BY account_id) AS account_max,
       count(*) OVER (PARTITION BY account_id) AS account_txns
FROM cur
