WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
b AS (SELECT eff_dt, count(*) AS bronze_rows, count(DISTINCT txn_id) AS bronze_txns FROM card_txns GROUP BY ALL),
s AS (SELECT eff_dt, count(*) AS silver_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS silver_amount FROM cur GROUP BY ALL)
SELECT b.eff_dt, bronze_rows, bronze_txns, coalesce(silver_rows, 0) AS silver_rows, silver_amount,
       bronze_txns = coalesce(silver_rows, 0) AS counts_match
FROM b LEFT JOIN s USING (eff_dt)
