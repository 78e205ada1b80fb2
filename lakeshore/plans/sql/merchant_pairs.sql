WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
items AS (SELECT DISTINCT account_id, eff_dt, merchant FROM cur WHERE merchant IS NOT NULL)
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, count(*) AS baskets
FROM items a JOIN items b ON a.account_id = b.account_id AND a.eff_dt = b.eff_dt AND a.merchant < b.merchant
GROUP BY ALL
