WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
r AS (SELECT account_id, txn_id, amount, row_number() OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS p
      FROM cur WHERE amount IS NOT NULL),
pairs AS (SELECT a.account_id, a.p AS pa, a.txn_id AS ida, b.p AS pb, b.txn_id AS idb
          FROM r a JOIN r b ON a.account_id = b.account_id AND a.p < b.p AND a.amount + b.amount = 100.00),
firstb AS (SELECT account_id, min(pb) AS pb FROM pairs GROUP BY ALL)
SELECT p.account_id, arg_max(p.ida, p.pa) AS first_txn_id, any_value(p.idb) AS second_txn_id
FROM pairs p JOIN firstb f ON p.account_id = f.account_id AND p.pb = f.pb GROUP BY p.account_id
