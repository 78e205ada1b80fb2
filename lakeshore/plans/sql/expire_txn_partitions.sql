SELECT * FROM card_txns WHERE eff_dt >= DATE '2024-04-01'
