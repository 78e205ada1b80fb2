SELECT id, CASE WHEN name IN ('#', 'NA') THEN NULL ELSE name END AS name, age, salary, CASE WHEN email IN ('#', 'NA') THEN NULL ELSE email END AS email, CASE WHEN phone IN ('#', 'NA') THEN NULL ELSE phone END AS phone, transaction_amount, income, CASE WHEN product_id IN ('#', 'NA') THEN NULL ELSE product_id END AS product_id,
       CASE WHEN address IN ('#', 'NA') THEN NULL ELSE address END AS address, CASE WHEN zip_code IN ('#', 'NA') THEN NULL ELSE zip_code END AS zip_code, updated_at, CASE WHEN source_file IN ('#', 'NA') THEN NULL ELSE source_file END AS source_file
FROM party_records
