WITH s AS (SELECT DISTINCT * FROM stock_feed WHERE coalesce(_change_type, 'insert') IN ('insert', 'update_postimage') AND stock IS NOT NULL),
g AS (SELECT country, product, stock - min(stock) OVER (PARTITION BY country, product ORDER BY _commit_version, coalesce(_change_type, 'insert') = 'update_postimage', stock DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gain FROM s)
SELECT country, product, CAST(greatest(0, coalesce(max(gain), 0)) AS BIGINT) AS max_gain FROM g GROUP BY ALL
