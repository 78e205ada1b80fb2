SELECT *, '2024-06-15' AS load_date FROM card_txns WHERE source_file LIKE 'txn\_20240615\_%' ESCAPE '\'
