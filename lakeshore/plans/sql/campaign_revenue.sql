WITH calendar(campaign, first_day, last_day) AS (VALUES ('spring', DATE '1996-03-01', DATE '1996-03-31'), ('autumn', DATE '1998-09-01', DATE '1998-10-31'),
                                                        ('new_year', DATE '1999-12-15', DATE '2000-01-14'))
SELECT campaign, r_name AS region, count(DISTINCT o_orderkey) AS n_orders, CAST(sum(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(28, 6))) AS DOUBLE) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN calendar ON CAST(o_orderdate AS DATE) BETWEEN first_day AND last_day
LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY campaign, r_name
