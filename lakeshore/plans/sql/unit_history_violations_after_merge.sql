WITH source AS (
  SELECT DISTINCT *
  FROM unit_updates
  QUALIFY rank() OVER (PARTITION BY pk1, pk2 ORDER BY updated_at DESC) = 1
), changes AS (
  SELECT s.pk1, s.pk2, t.pk1 IS NOT NULL AS known
  FROM source s LEFT JOIN unit_dim t ON s.pk1 = t.pk1 AND s.pk2 = t.pk2 AND t.active_status = 'Y'
  WHERE t.pk1 IS NULL OR (s.dim1, s.dim2, s.dim3, s.dim4) IS DISTINCT FROM (t.dim1, t.dim2, t.dim3, t.dim4)
), merged AS (
  SELECT d.pk1, d.pk2, CASE WHEN c.known AND active_status = 'Y' THEN 'N' ELSE active_status END AS active_status,
    start_date, CASE WHEN c.known AND active_status = 'Y' THEN DATE '2024-09-01' ELSE end_date END AS end_date
  FROM unit_dim d LEFT JOIN changes c ON d.pk1 = c.pk1 AND d.pk2 = c.pk2
  UNION ALL
  SELECT pk1, pk2, 'Y', DATE '2024-09-01', DATE '9999-12-31' FROM changes
), numbered AS (
  SELECT *, row_number() OVER () AS n FROM merged WHERE pk1 IS NOT NULL AND pk2 IS NOT NULL
), per_key AS (
  SELECT pk1, pk2, count(*) FILTER (active_status = 'Y') AS current_rows,
    bool_or(EXISTS (SELECT 1 FROM numbered b WHERE a.pk1 = b.pk1 AND a.pk2 = b.pk2 AND a.n <> b.n
      AND greatest(a.start_date, b.start_date) < least(a.end_date, b.end_date))) AS has_overlap
  FROM numbered a
  GROUP BY pk1, pk2
)
SELECT * FROM per_key WHERE current_rows <> 1 OR has_overlap
