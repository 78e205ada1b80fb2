WITH src AS (SELECT * FROM unit_updates QUALIFY row_number() OVER (PARTITION BY pk1, pk2 ORDER BY updated_at DESC) = 1),
cur AS (SELECT * FROM unit_dim WHERE active_status = 'Y'),
m AS (SELECT s.*, c.pk1 AS tpk1, c.start_date AS tstart FROM src s LEFT JOIN cur c ON s.pk1 = c.pk1 AND s.pk2 = c.pk2),
versioned AS (SELECT * FROM m WHERE tpk1 IS NOT NULL AND updated_at > CAST(tstart AS TIMESTAMP) AND tstart <> DATE '2024-09-01'),
opened AS (SELECT pk1, pk2, dim1, dim2, dim3, dim4 FROM versioned UNION ALL SELECT pk1, pk2, dim1, dim2, dim3, dim4 FROM m WHERE tpk1 IS NULL)
SELECT u.pk1, u.pk2, u.dim1, u.dim2, u.dim3, u.dim4,
       CASE WHEN v.tpk1 IS NOT NULL AND u.active_status = 'Y' THEN 'N' ELSE u.active_status END AS active_status,
       u.start_date,
       CASE WHEN v.tpk1 IS NOT NULL AND u.active_status = 'Y' THEN DATE '2024-08-31' ELSE u.end_date END AS end_date
FROM unit_dim u LEFT JOIN versioned v ON u.pk1 = v.pk1 AND u.pk2 = v.pk2
UNION ALL
SELECT pk1, pk2, dim1, dim2, dim3, dim4, 'Y', DATE '2024-09-01', CAST(NULL AS DATE) FROM opened
