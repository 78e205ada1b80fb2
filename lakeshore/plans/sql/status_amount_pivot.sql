WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT account_id,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'posted'), 0) AS DECIMAL(28,2)) AS posted_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0) AS DECIMAL(28,2)) AS pending_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE status = 'reversed'), 0) AS DECIMAL(28,2)) AS reversed_amount
FROM cur GROUP BY account_id
