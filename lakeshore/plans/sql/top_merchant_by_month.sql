WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
t AS (SELECT strftime(txn_ts, '%Y-%m') AS txn_month, merchant, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
      FROM cur WHERE merchant IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT * FROM t QUALIFY total_amount = max(total_amount) OVER (PARTITION BY txn_month)
