WITH cur AS (
  SELECT *
  FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), undone AS (
  SELECT reversal_of AS txn_id, sum(amount) AS amount
  FROM cur
  WHERE reversal_of IS NOT NULL
  GROUP BY reversal_of
), daily AS (
  SELECT account_id, eff_dt, sum(coalesce(cur.amount, 0) + coalesce(undone.amount, 0)) AS net
  FROM cur LEFT JOIN undone USING (txn_id)
  WHERE status = 'posted' AND reversal_of IS NULL
  GROUP BY account_id, eff_dt
)
SELECT account_id, eff_dt, net::DECIMAL(28,2) AS net_amount,
  (sum(net) OVER (PARTITION BY account_id ORDER BY eff_dt))::DECIMAL(28,2) AS balance
FROM daily
