WITH versions AS (
  SELECT id, updated_at, email, phone, address, product_id
  FROM party_records
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY source_file DESC NULLS LAST, email DESC NULLS LAST,
    phone DESC NULLS LAST, address DESC NULLS LAST, product_id DESC NULLS LAST) = 1
), changed AS (
  SELECT *
  FROM versions
  WINDOW w AS (PARTITION BY id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1
    OR email IS DISTINCT FROM lag(email) OVER w OR phone IS DISTINCT FROM lag(phone) OVER w
    OR address IS DISTINCT FROM lag(address) OVER w OR product_id IS DISTINCT FROM lag(product_id) OVER w
)
SELECT id, email, phone, address, product_id, updated_at AS valid_from,
  coalesce(lead(updated_at) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
  CASE WHEN lead(updated_at) OVER w IS NULL THEN 'Y' ELSE 'N' END AS active_status
FROM changed
WINDOW w AS (PARTITION BY id ORDER BY updated_at)
