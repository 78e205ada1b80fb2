WITH f AS (
  SELECT *, coalesce(lag(end_date) OVER (PARTITION BY pk1, pk2 ORDER BY start_date, end_date) > start_date, false) AS overlap
  FROM unit_dim)
SELECT pk1, pk2, count(*) AS n_rows, count(*) FILTER (WHERE active_status = 'Y') AS n_current,
       count(*) FILTER (WHERE overlap) AS n_overlaps
FROM f GROUP BY pk1, pk2
HAVING count(*) FILTER (WHERE active_status = 'Y') <> 1 OR count(*) FILTER (WHERE overlap) > 0
