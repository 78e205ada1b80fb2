SELECT txn_id, ingested_at, tags[1] AS first_tag, CASE WHEN len(tags) > 0 THEN tags[len(tags)] END AS last_tag,
       CAST(len(tags) AS INTEGER) AS n_tags, tags[1:2] AS first_two, list_reverse(tags) AS reversed_tags
FROM card_txns
