WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT txn_id, account_id,
       count(currency) OVER w AS run_no,
       last_value(currency IGNORE NULLS) OVER w AS run_currency
FROM cur
WINDOW w AS (PARTITION BY account_id ORDER BY txn_ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
