WITH f AS (SELECT DISTINCT country, product, sales, stock, coalesce(_change_type, 'insert') AS _change_type, _commit_version, _commit_timestamp
           FROM stock_feed),
old AS (SELECT country, product, sales, stock FROM (SELECT * FROM f WHERE _change_type <> 'update_preimage' AND _commit_version <= 20
QUALIFY row_number() OVER (PARTITION BY country, product ORDER BY _commit_version DESC, CASE _change_type WHEN 'delete' THEN 2 WHEN 'insert' THEN 1 ELSE 0 END, sales DESC, stock DESC) = 1) WHERE _change_type <> 'delete'),
new AS (SELECT country, product, sales, stock FROM (SELECT * FROM f WHERE _change_type <> 'update_preimage' AND _commit_version <= 30
QUALIFY row_number() OVER (PARTITION BY country, product ORDER BY _commit_version DESC, CASE _change_type WHEN 'delete' THEN 2 WHEN 'insert' THEN 1 ELSE 0 END, sales DESC, stock DESC) = 1) WHERE _change_type <> 'delete'),
j AS (SELECT o.country AS oc, o.product AS op, o.sales AS os, o.stock AS ost, n.country AS nc, n.product AS np, n.sales AS ns, n.stock AS nst
      FROM old o FULL JOIN new n ON o.country = n.country AND o.product = n.product)
SELECT nc AS country, np AS product, ns AS sales, nst AS stock, 'insert' AS _change_type, CAST(30 AS BIGINT) AS _commit_version FROM j WHERE oc IS NULL
UNION ALL SELECT oc, op, os, ost, 'delete', 30 FROM j WHERE nc IS NULL
UNION ALL SELECT oc, op, os, ost, 'update_preimage', 30 FROM j WHERE oc IS NOT NULL AND nc IS NOT NULL AND (os, ost) IS DISTINCT FROM (ns, nst)
UNION ALL SELECT nc, np, ns, nst, 'update_postimage', 30 FROM j WHERE oc IS NOT NULL AND nc IS NOT NULL AND (os, ost) IS DISTINCT FROM (ns, nst)
