WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT tag, count(*) AS n FROM (SELECT unnest(tags) AS tag FROM cur) GROUP BY tag
