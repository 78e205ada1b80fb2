WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
party AS (SELECT id, product_id FROM party_records WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source_file DESC) = 1)
SELECT strftime(c.txn_ts, '%Y-%m') AS txn_month, p.product_id, count(*) AS txn_count,
       count(DISTINCT c.account_id) AS accounts, CAST(sum(c.amount) AS DECIMAL(28,2)) AS total_amount
FROM cur c LEFT JOIN party p ON p.id = c.account_id
WHERE c.amount IS NOT NULL GROUP BY ALL
