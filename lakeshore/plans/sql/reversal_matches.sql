WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT r.txn_id, r.reversal_of, r.account_id, r.amount, o.account_id AS original_account_id, o.amount AS original_amount,
       CASE WHEN o.txn_id IS NULL THEN 'orphan' WHEN o.account_id <> r.account_id THEN 'account_mismatch'
            WHEN coalesce(o.amount = -r.amount, false) THEN 'matched' ELSE 'amount_mismatch' END AS outcome
FROM cur r LEFT JOIN cur o ON o.txn_id = r.reversal_of
WHERE r.reversal_of IS NOT NULL
