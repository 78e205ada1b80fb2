WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT txn_id, CAST(i - 1 AS INTEGER) AS pos, tags[i] AS tag
FROM (SELECT txn_id, tags, generate_subscripts(tags, 1) AS i FROM cur WHERE len(tags) > 0)
