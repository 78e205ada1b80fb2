WITH m AS (SELECT DISTINCT merchant FROM card_txns WHERE merchant IS NOT NULL)
SELECT merchant, CAST(length(merchant) AS INTEGER) AS n_chars, upper(merchant) AS upper_name,
       trim(merchant, ' ') AS trimmed, array_to_string(list_reverse(regexp_extract_all(merchant, '(?s).')), '') AS reversed,
       trim(merchant, ' ') || ' (' || length(merchant) || ')' AS label
FROM m
