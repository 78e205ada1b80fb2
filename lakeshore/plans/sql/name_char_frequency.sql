SELECT product_id, ch, count(*) AS n
FROM (SELECT product_id, unnest(regexp_extract_all(name, '(?s).')) AS ch FROM party_records WHERE name IS NOT NULL)
GROUP BY ALL
