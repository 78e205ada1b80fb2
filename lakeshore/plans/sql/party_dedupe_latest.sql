SELECT * FROM party_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source_file DESC) = 1
