SELECT source_file, upper(split_part(source_file, '.', 1)) AS file_tag, count(*) AS row_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM card_txns GROUP BY source_file
