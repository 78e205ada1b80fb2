SELECT id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, regexp_replace(phone, '[0-9]', '', 'g') AS non_digits,
       CASE WHEN strpos(phone, '-') > 0 THEN substr(phone, 1, strpos(phone, '-') - 1) ELSE phone END AS code,
       CASE WHEN strpos(phone, '-') > 0 THEN substr(phone, strpos(phone, '-') + 1) END AS remainder
FROM party_records
