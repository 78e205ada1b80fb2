WITH f AS (SELECT DISTINCT country, product, sales, stock, coalesce(_change_type, 'insert') AS _change_type, _commit_version, _commit_timestamp
           FROM stock_feed)
SELECT country, product, sales, stock, _change_type, _commit_version, _commit_timestamp FROM f
WHERE _change_type <> 'update_preimage' AND _commit_version >= 20
QUALIFY row_number() OVER (PARTITION BY country, product ORDER BY _commit_version DESC, CASE _change_type WHEN 'delete' THEN 2 WHEN 'insert' THEN 1 ELSE 0 END, sales DESC, stock DESC) = 1
