WITH active AS (SELECT account_id AS id FROM card_txns WHERE eff_dt >= DATE '2024-07-01'
                UNION SELECT id FROM party_records WHERE updated_at >= TIMESTAMP '2024-07-01 00:00:00' AND id IS NOT NULL),
judged AS (SELECT *, CASE WHEN id IS NULL THEN updated_at < TIMESTAMP '2024-07-01 00:00:00' ELSE id NOT IN (SELECT id FROM active) END AS anonymised FROM party_records)
SELECT id, CASE WHEN NOT anonymised THEN name END AS name, age, salary, CASE WHEN NOT anonymised THEN email END AS email,
       CASE WHEN NOT anonymised THEN phone END AS phone, transaction_amount, income, product_id, CASE WHEN NOT anonymised THEN address END AS address,
       CASE WHEN NOT anonymised THEN zip_code END AS zip_code, updated_at, source_file, anonymised
FROM judged
