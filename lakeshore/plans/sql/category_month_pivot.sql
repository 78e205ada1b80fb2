WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT category,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 1), 0) AS DECIMAL(28,2)) AS m01,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 2), 0) AS DECIMAL(28,2)) AS m02,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 3), 0) AS DECIMAL(28,2)) AS m03,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 4), 0) AS DECIMAL(28,2)) AS m04,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 5), 0) AS DECIMAL(28,2)) AS m05,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 6), 0) AS DECIMAL(28,2)) AS m06,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 7), 0) AS DECIMAL(28,2)) AS m07,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 8), 0) AS DECIMAL(28,2)) AS m08,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 9), 0) AS DECIMAL(28,2)) AS m09,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 10), 0) AS DECIMAL(28,2)) AS m10,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 11), 0) AS DECIMAL(28,2)) AS m11,
  CAST(coalesce(sum(amount) FILTER (WHERE month(txn_ts) = 12), 0) AS DECIMAL(28,2)) AS m12
FROM cur WHERE year(txn_ts) = 2024 GROUP BY category
