WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1),
a AS (SELECT card_no, count(*) AS n FROM cur WHERE card_no IS NOT NULL AND strftime(txn_ts, '%Y-%m') = '2024-01' GROUP BY ALL),
b AS (SELECT card_no, count(*) AS n FROM cur WHERE card_no IS NOT NULL AND strftime(txn_ts, '%Y-%m') = '2024-02' GROUP BY ALL),
m AS (SELECT coalesce(a.card_no, b.card_no) AS card_no, greatest(coalesce(a.n, 0), coalesce(b.n, 0)) AS n
      FROM a FULL JOIN b ON a.card_no = b.card_no)
SELECT card_no FROM m, range(n)
