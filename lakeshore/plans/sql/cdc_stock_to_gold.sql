WITH f AS (SELECT DISTINCT country, product, sales, stock, coalesce(_change_type, 'insert') AS _change_type, _commit_version, _commit_timestamp
           FROM stock_feed),
l AS (SELECT * FROM f WHERE _change_type <> 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY country, product ORDER BY _commit_version DESC, CASE _change_type WHEN 'delete' THEN 2 WHEN 'insert' THEN 1 ELSE 0 END, sales DESC, stock DESC) = 1)
SELECT country, product, CASE WHEN stock <> 0 THEN CAST(sales AS DOUBLE) / stock END AS sales_rate
FROM l WHERE _change_type <> 'delete'
