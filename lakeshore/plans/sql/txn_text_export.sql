WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT concat_ws('|', coalesce(CAST(txn_id AS VARCHAR), ''), coalesce(CAST(account_id AS VARCHAR), ''),
                 coalesce(strftime(eff_dt, '%Y-%m-%d'), ''), coalesce(CAST(amount AS VARCHAR), ''),
                 coalesce(currency, ''), coalesce(merchant, ''), coalesce(status, '')) AS line
FROM cur
