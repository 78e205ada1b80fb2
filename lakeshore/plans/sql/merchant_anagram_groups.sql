WITH m AS (SELECT DISTINCT merchant FROM card_txns WHERE merchant IS NOT NULL),
s AS (SELECT merchant, array_to_string(list_sort(regexp_extract_all(merchant, '(?s).')), '') AS signature FROM m)
SELECT signature, list_sort(list(merchant)) AS members FROM s GROUP BY signature HAVING count(*) >= 2
