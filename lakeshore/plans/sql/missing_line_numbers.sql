WITH lines AS (SELECT * FROM landed_lines WHERE file_name LIKE 'emp\_%.csv' ESCAPE '\'),
m AS (SELECT file_name, max(line_no) AS hi FROM lines GROUP BY ALL),
a AS (SELECT file_name, CAST(unnest(range(1, hi + 1)) AS INTEGER) AS line_no FROM m)
SELECT file_name, line_no FROM a EXCEPT SELECT file_name, line_no FROM lines
