WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT channel, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM cur GROUP BY channel
