WITH cur AS (
  SELECT *
  FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), at_mark AS (
  SELECT *
  FROM card_txns
  WHERE ingested_at <= TIMESTAMP '2024-10-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
), late AS (
  SELECT DISTINCT txn_id FROM card_txns WHERE ingested_at > TIMESTAMP '2024-10-01 00:00:00'
), touched AS (
  SELECT eff_dt FROM cur WHERE txn_id IN (SELECT txn_id FROM late)
  UNION
  SELECT eff_dt FROM at_mark WHERE txn_id IN (SELECT txn_id FROM late)
)
SELECT eff_dt, count(*) AS n_txns, sum(amount)::DECIMAL(28,2) AS total_amount,
  eff_dt IN (SELECT eff_dt FROM touched) AS refreshed
FROM cur
GROUP BY eff_dt
