SELECT txn_id, ingested_at, merchant FROM card_txns WHERE contains(lower(merchant), 'cafe')
