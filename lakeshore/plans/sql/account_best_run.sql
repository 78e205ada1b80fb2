WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
p AS (SELECT account_id, sum(amount) OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ps,
      txn_ts, txn_id FROM cur WHERE amount IS NOT NULL),
m AS (SELECT account_id, ps, least(0, coalesce(min(ps) OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lo FROM p)
SELECT account_id, CAST(max(ps - lo) AS DECIMAL(28,2)) AS best_run FROM m GROUP BY account_id
