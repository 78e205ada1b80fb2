SELECT country, product, _commit_version, _change_type,
       CASE WHEN stock <> 0 THEN CAST(sales AS DOUBLE) / stock END AS ratio,
       CASE WHEN stock <> 0 THEN sales % stock END AS remainder,
       CASE WHEN stock <> 0 THEN CAST(floor(CAST(sales AS DECIMAL(38,0)) / stock) AS BIGINT) END AS quotient
FROM stock_feed
