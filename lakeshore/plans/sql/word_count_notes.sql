SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM landed_lines WHERE file_name LIKE 'notes\_%.txt' ESCAPE '\')
GROUP BY word
