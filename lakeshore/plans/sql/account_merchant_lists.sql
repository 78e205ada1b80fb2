WITH cur AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1)
SELECT account_id,
       coalesce(list_sort(list(merchant) FILTER (WHERE merchant IS NOT NULL)), []) AS merchant_list,
       coalesce(list_sort(list(DISTINCT merchant) FILTER (WHERE merchant IS NOT NULL)), []) AS merchant_set
FROM cur GROUP BY account_id
