WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT account_id,
  arg_max_null(amount, (txn_ts, txn_id)) FILTER (WHERE channel = 'pos') AS pos,
  arg_max_null(amount, (txn_ts, txn_id)) FILTER (WHERE channel = 'online') AS online,
  arg_max_null(amount, (txn_ts, txn_id)) FILTER (WHERE channel = 'atm') AS atm,
  arg_max_null(amount, (txn_ts, txn_id)) FILTER (WHERE channel = 'transfer') AS transfer
FROM cur GROUP BY account_id
