WITH src AS (SELECT * FROM unit_updates QUALIFY row_number() OVER (PARTITION BY pk1, pk2 ORDER BY updated_at DESC) = 1),
cur AS (SELECT pk1, pk2, dim1 FROM unit_dim WHERE active_status = 'Y'),
prev AS (SELECT pk1, pk2, dim1 AS prev_dim1 FROM unit_dim WHERE active_status = 'N'
         QUALIFY row_number() OVER (PARTITION BY pk1, pk2 ORDER BY end_date DESC, start_date DESC) = 1),
t AS (SELECT c.*, p.prev_dim1 FROM cur c LEFT JOIN prev p ON c.pk1 = p.pk1 AND c.pk2 = p.pk2)
SELECT coalesce(t.pk1, s.pk1) AS pk1, CASE WHEN t.pk1 IS NULL THEN s.pk2 ELSE t.pk2 END AS pk2,
       CASE WHEN t.pk1 IS NULL OR (s.pk1 IS NOT NULL AND s.dim1 IS DISTINCT FROM t.dim1) THEN s.dim1 ELSE t.dim1 END AS dim1,
       CASE WHEN t.pk1 IS NULL THEN NULL WHEN s.pk1 IS NOT NULL AND s.dim1 IS DISTINCT FROM t.dim1 THEN t.dim1 ELSE t.prev_dim1 END AS prev_dim1
FROM t FULL JOIN src s ON t.pk1 = s.pk1 AND t.pk2 = s.pk2
