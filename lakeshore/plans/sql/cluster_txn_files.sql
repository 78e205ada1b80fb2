SELECT * FROM card_txns
