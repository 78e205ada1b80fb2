WITH known(currency_code, currency_name) AS (
  VALUES ('USD', 'US dollar'), ('EUR', 'Euro'), ('GBP', 'Pound sterling'), ('INR', 'Indian rupee')
), cur AS (
  SELECT currency, amount
  FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
)
SELECT currency_code, currency_name, count(*) AS n_txns, sum(amount)::DECIMAL(28,2) AS total_amount
FROM cur LEFT JOIN known ON upper(trim(currency, ' ')) = currency_code
GROUP BY currency_code, currency_name
