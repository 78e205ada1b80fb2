WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
activity AS (SELECT account_id, count(*) AS n, sum(amount) AS total, max(eff_dt) AS last_day FROM cur GROUP BY account_id),
master AS (SELECT * FROM party_records WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source_file DESC, product_id DESC NULLS LAST, zip_code DESC NULLS LAST) = 1)
SELECT coalesce(a.account_id, m.id) AS account_id, m.id IS NOT NULL AS has_party, m.product_id, m.zip_code, coalesce(a.n, 0) AS n_txns,
       CAST(a.total AS DECIMAL(28, 2)) AS total_amount, a.last_day AS last_eff_dt
FROM activity a FULL JOIN master m ON a.account_id = m.id
