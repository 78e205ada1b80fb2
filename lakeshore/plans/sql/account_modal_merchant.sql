WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
counts AS (SELECT account_id, merchant, count(*) AS n_merchant FROM cur WHERE merchant IS NOT NULL GROUP BY ALL),
totals AS (SELECT account_id, count(*) AS n_account FROM cur GROUP BY ALL)
SELECT c.account_id, c.merchant, c.n_merchant, t.n_account
FROM counts c JOIN totals t USING (account_id)
QUALIFY c.n_merchant = max(c.n_merchant) OVER (PARTITION BY c.account_id)
