SELECT DISTINCT merchant, category FROM card_txns
