WITH n AS (SELECT * FROM landed_lines WHERE file_name LIKE 'notes\_%.txt' ESCAPE '\')
SELECT a.file_name, a.line_no,
       CASE WHEN a.line_no % 2 = 1 THEN coalesce(b.line, a.line) ELSE b.line END AS swapped_line
FROM n a LEFT JOIN n b ON a.file_name = b.file_name
 AND b.line_no = CASE WHEN a.line_no % 2 = 1 THEN a.line_no + 1 ELSE a.line_no - 1 END
