WITH months AS (SELECT DISTINCT date_trunc('month', eff_dt)::DATE AS month FROM card_txns),
closed AS (SELECT m.month, t.txn_id, t.eff_dt, t.amount FROM months m JOIN card_txns t ON t.ingested_at < m.month + INTERVAL 1 MONTH + INTERVAL 3 DAY
           QUALIFY row_number() OVER (PARTITION BY m.month, t.txn_id ORDER BY t.ingested_at DESC) = 1),
cur AS (SELECT date_trunc('month', eff_dt)::DATE AS month, txn_id, amount FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
c AS (SELECT month, txn_id, amount FROM closed WHERE date_trunc('month', eff_dt) = month)
SELECT strftime(coalesce(c.month, n.month), '%Y-%m') AS txn_month, count(c.txn_id) AS closed_txns, count(n.txn_id) AS current_txns,
       CAST(sum(c.amount) AS DECIMAL(28, 2)) AS closed_amount, CAST(sum(n.amount) AS DECIMAL(28, 2)) AS current_amount,
       count(*) FILTER (c.txn_id IS NULL) AS late_txns, count(*) FILTER (n.txn_id IS NULL) AS withdrawn_txns,
       count(*) FILTER (c.txn_id IS NOT NULL AND n.txn_id IS NOT NULL AND c.amount IS DISTINCT FROM n.amount) AS changed_txns
FROM c FULL JOIN cur n ON c.txn_id = n.txn_id AND c.month = n.month GROUP BY 1
