SELECT txn_id, ingested_at,
       CASE WHEN card_no IS NULL THEN NULL
            WHEN length(card_no) > 8 THEN left(card_no, 4) || repeat('*', length(card_no) - 8) || right(card_no, 4)
            ELSE repeat('*', length(card_no)) END AS card_masked
FROM card_txns
