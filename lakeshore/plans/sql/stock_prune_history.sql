WITH early AS (
  SELECT DISTINCT country, product, sales, stock, _change_type, _commit_version, _commit_timestamp FROM stock_feed
  WHERE _commit_timestamp <= TIMESTAMP '2024-01-05 00:00:00' AND coalesce(_change_type, 'insert') <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY country, product
                             ORDER BY _commit_version DESC,
                                      CASE coalesce(_change_type, 'insert') WHEN 'delete' THEN 2 WHEN 'insert' THEN 1 ELSE 0 END,
                                      sales DESC, stock DESC, _change_type DESC NULLS LAST) = 1)
SELECT * FROM stock_feed WHERE _commit_timestamp > TIMESTAMP '2024-01-05 00:00:00'
UNION ALL
SELECT * FROM early WHERE coalesce(_change_type, 'insert') <> 'delete'
