SELECT * EXCLUDE (latest), updated_at = latest AS is_latest
FROM (SELECT *, max(updated_at) OVER (PARTITION BY id) AS latest FROM party_records WHERE id IS NOT NULL)
WHERE name IS NOT NULL
  AND coalesce(age BETWEEN 18 AND 60, true)
  AND coalesce(salary >= 0, true)
  AND coalesce(regexp_full_match(email, '[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\.[A-Za-z0-9_]+'), true)
  AND coalesce(regexp_full_match(phone, '[0-9]{10}'), true)
  AND coalesce(transaction_amount >= 0, true)
  AND coalesce(product_id IN ('prod_001', 'prod_002', 'prod_003'), true)
  AND coalesce(length(zip_code) = 5, true)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source_file DESC, name DESC NULLS LAST, age DESC NULLS LAST,
  salary DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, transaction_amount DESC NULLS LAST, income DESC NULLS LAST,
  product_id DESC NULLS LAST, address DESC NULLS LAST, zip_code DESC NULLS LAST) = 1
