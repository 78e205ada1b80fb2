WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT category, strftime(txn_ts, '%Y-%m') AS txn_month, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM cur GROUP BY ALL
