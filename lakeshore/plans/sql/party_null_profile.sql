WITH n AS (SELECT count(*) AS total FROM party_records),
c AS (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'salary' AS column_name, count(*) FILTER (WHERE salary IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'transaction_amount' AS column_name, count(*) FILTER (WHERE transaction_amount IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'income' AS column_name, count(*) FILTER (WHERE income IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'zip_code' AS column_name, count(*) FILTER (WHERE zip_code IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_count FROM party_records
  UNION ALL
  SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS null_count FROM party_records)
SELECT column_name, null_count,
       CASE WHEN null_count = 0 THEN 'none' WHEN null_count = n.total THEN 'all' ELSE 'some' END AS status
FROM c, n
