WITH n AS (SELECT count(*) AS total FROM card_txns),
c AS (
  SELECT 'txn_id' AS column_name, count(*) FILTER (WHERE txn_id IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'txn_ts' AS column_name, count(*) FILTER (WHERE txn_ts IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'eff_dt' AS column_name, count(*) FILTER (WHERE eff_dt IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'merchant' AS column_name, count(*) FILTER (WHERE merchant IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'reversal_of' AS column_name, count(*) FILTER (WHERE reversal_of IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'card_no' AS column_name, count(*) FILTER (WHERE card_no IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'tags' AS column_name, count(*) FILTER (WHERE tags IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS null_count FROM card_txns
  UNION ALL
  SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count FROM card_txns)
SELECT column_name, null_count,
       CASE WHEN null_count = 0 THEN 'none' WHEN null_count = n.total THEN 'all' ELSE 'some' END AS status
FROM c, n
