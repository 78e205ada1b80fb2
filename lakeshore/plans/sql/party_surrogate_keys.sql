SELECT row_number() OVER (ORDER BY updated_at NULLS FIRST, id NULLS FIRST, name NULLS FIRST, age NULLS FIRST,
         salary NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, transaction_amount NULLS FIRST, income NULLS FIRST,
         product_id NULLS FIRST, address NULLS FIRST, zip_code NULLS FIRST, source_file NULLS FIRST) AS sk, id, name, age, salary, email, phone, transaction_amount, income, product_id, address, zip_code, updated_at, source_file
FROM party_records
