WITH passed AS (SELECT * FROM customer WHERE coalesce(c_acctbal >= 0, true)),
t AS (
  SELECT r.r_name AS region, CAST(year(o.o_orderdate) AS INTEGER) AS order_year, c.c_mktsegment AS segment,
         count(*) AS n_orders, sum(CAST(o.o_totalprice AS DECIMAL(18,2))) AS rev
  FROM orders o JOIN passed c ON o.o_custkey = c.c_custkey
  JOIN nation n ON n.n_nationkey = c.c_nationkey JOIN region r ON r.r_regionkey = n.n_regionkey
  GROUP BY ALL)
SELECT region, order_year, segment, n_orders, CAST(rev AS DOUBLE) AS revenue FROM t
QUALIFY rank() OVER (PARTITION BY region, order_year ORDER BY rev DESC) = 1
