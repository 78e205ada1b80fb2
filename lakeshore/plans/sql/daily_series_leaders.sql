WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
d AS (SELECT account_id, eff_dt, CAST(sum(amount) AS DECIMAL(28,2)) AS day_total FROM cur WHERE amount IS NOT NULL GROUP BY ALL)
SELECT account_id, eff_dt, day_total FROM d
QUALIFY coalesce(day_total > max(day_total) OVER (PARTITION BY account_id ORDER BY eff_dt
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), true)
