SELECT id, zip_code, source_file FROM party_records WHERE zip_code IS NOT NULL AND NOT regexp_full_match(zip_code, '[0-9]*')
