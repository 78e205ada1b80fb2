WITH src AS (SELECT * FROM unit_updates QUALIFY row_number() OVER (PARTITION BY pk1, pk2 ORDER BY updated_at DESC) = 1),
cur AS (SELECT * FROM unit_dim WHERE active_status = 'Y'),
m AS (SELECT s.*, c.pk1 AS tpk1, c.pk2 AS tpk2,
             (s.dim1, s.dim2, s.dim3, s.dim4) IS NOT DISTINCT FROM (c.dim1, c.dim2, c.dim3, c.dim4) AS same
      FROM src s LEFT JOIN cur c ON s.pk1 = c.pk1 AND s.pk2 = c.pk2),
changed AS (SELECT * FROM m WHERE tpk1 IS NOT NULL AND NOT same),
opened AS (SELECT pk1, pk2, dim1, dim2, dim3, dim4 FROM m WHERE tpk1 IS NULL OR NOT same)
SELECT u.pk1, u.pk2, u.dim1, u.dim2, u.dim3, u.dim4,
       CASE WHEN c.tpk1 IS NOT NULL AND u.active_status = 'Y' THEN 'N' ELSE u.active_status END AS active_status,
       u.start_date,
       CASE WHEN c.tpk1 IS NOT NULL AND u.active_status = 'Y' THEN DATE '2024-09-01' ELSE u.end_date END AS end_date
FROM unit_dim u LEFT JOIN changed c ON u.pk1 = c.tpk1 AND u.pk2 = c.tpk2
UNION ALL
SELECT pk1, pk2, dim1, dim2, dim3, dim4, 'Y', DATE '2024-09-01', DATE '9999-12-31' FROM opened
