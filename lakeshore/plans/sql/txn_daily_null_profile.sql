  SELECT eff_dt, count(*) AS n_rows, 'txn_id' AS column_name, count(*) FILTER (WHERE txn_id IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'txn_ts' AS column_name, count(*) FILTER (WHERE txn_ts IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'merchant' AS column_name, count(*) FILTER (WHERE merchant IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'reversal_of' AS column_name, count(*) FILTER (WHERE reversal_of IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'card_no' AS column_name, count(*) FILTER (WHERE card_no IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'tags' AS column_name, count(*) FILTER (WHERE tags IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
UNION ALL
  SELECT eff_dt, count(*) AS n_rows, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count FROM card_txns GROUP BY eff_dt
