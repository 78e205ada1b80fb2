SELECT coalesce(id, -9999) AS id, coalesce(name, 'unknown') AS name, CAST(coalesce(age, -9999) AS INTEGER) AS age, salary,
       coalesce(email, 'unknown') AS email, coalesce(phone, 'unknown') AS phone, transaction_amount, income,
       coalesce(product_id, 'unknown') AS product_id, coalesce(address, 'unknown') AS address,
       coalesce(zip_code, 'unknown') AS zip_code, updated_at, coalesce(source_file, 'unknown') AS source_file
FROM party_records
