WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
d AS (SELECT account_id, eff_dt, CAST(sum(amount) AS DECIMAL(28,2)) AS day_total FROM cur WHERE amount IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lag(day_total) OVER (PARTITION BY account_id ORDER BY eff_dt) AS prev,
             lead(day_total) OVER (PARTITION BY account_id ORDER BY eff_dt) AS next FROM d)
SELECT account_id, eff_dt, day_total FROM n
WHERE (prev IS NULL OR day_total > prev) AND (next IS NULL OR day_total > next)
