WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT account_id, eff_dt, coalesce(string_agg(merchant, ', ' ORDER BY txn_ts, txn_id), '') AS trail,
       count(*) AS n_txns
FROM cur GROUP BY account_id, eff_dt
