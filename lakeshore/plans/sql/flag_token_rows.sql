SELECT id, updated_at,
       coalesce(name IN ('#', 'NA'), false) OR coalesce(email IN ('#', 'NA'), false) OR coalesce(phone IN ('#', 'NA'), false)
       OR coalesce(product_id IN ('#', 'NA'), false) OR coalesce(address IN ('#', 'NA'), false)
       OR coalesce(zip_code IN ('#', 'NA'), false) OR coalesce(source_file IN ('#', 'NA'), false) AS has_token
FROM party_records
