WITH w AS (SELECT id, name, CASE WHEN trim(name, ' ') <> '' THEN string_split_regex(trim(name, ' '), ' +') END AS words
           FROM party_records)
SELECT id, name, words[1] AS first_name,
       CASE WHEN len(words) >= 3 THEN array_to_string(words[2:len(words) - 1], ' ') END AS middle_name,
       CASE WHEN len(words) >= 2 THEN words[len(words)] END AS last_name
FROM w
