SELECT id, name, age, salary, sha256('lake-salt-07' || email) AS email, sha256('lake-salt-07' || phone) AS phone,
       transaction_amount, income, product_id, address, zip_code, updated_at, source_file
FROM party_records
