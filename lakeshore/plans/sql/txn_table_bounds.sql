SELECT count(*) AS n_rows, min(eff_dt) AS min_eff_dt, max(eff_dt) AS max_eff_dt,
       min(ingested_at) AS min_ingested_at, max(ingested_at) AS max_ingested_at,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM card_txns
