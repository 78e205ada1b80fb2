SELECT txn_id, account_id, source_file, ingested_at FROM card_txns t
WHERE NOT EXISTS (SELECT 1 FROM party_records p WHERE p.id IS NOT NULL AND p.id = t.account_id)
