WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
rows AS (SELECT category, CAST(year(txn_ts) AS INTEGER) AS year, amount FROM cur WHERE category IS NOT NULL),
years AS (SELECT DISTINCT year FROM rows),
cats AS (SELECT DISTINCT category FROM rows),
totals AS (SELECT category, year, sum(amount) AS t FROM rows GROUP BY ALL),
grid AS (
  SELECT c.category, y.year, CAST(coalesce(t.t, 0) AS DECIMAL(28,2)) AS total_amount
  FROM cats c CROSS JOIN years y LEFT JOIN totals t ON t.category = c.category AND t.year = y.year)
SELECT category, year, total_amount,
       CAST(sum(total_amount) OVER (PARTITION BY category) AS DECIMAL(28,2)) AS category_total,
       CASE WHEN sum(total_amount) OVER (PARTITION BY category) > 100000.00 THEN 'above'
            WHEN sum(total_amount) OVER (PARTITION BY category) = 100000.00 THEN 'equal' ELSE 'below' END AS grade
FROM grid
