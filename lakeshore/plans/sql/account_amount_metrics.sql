WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT account_id, count(*) AS n_txns, count(amount) AS n_amounts,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM cur GROUP BY account_id
