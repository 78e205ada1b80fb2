WITH lines AS (SELECT * FROM landed_lines WHERE file_name LIKE 'emp\_%.csv' ESCAPE '\'),
h AS (SELECT file_name, string_split(line, ',') AS hdr FROM lines WHERE line_no = 1),
r AS (SELECT l.file_name, l.line_no, l.line, string_split(l.line, ',') AS f, h.hdr
      FROM lines l LEFT JOIN h USING (file_name) WHERE l.line_no <> 1 AND trim(l.line) <> ''),
ok AS (SELECT * FROM r WHERE len(f) = len(hdr)),
d AS (SELECT file_name, line_no, CASE WHEN regexp_full_match(nullif(f[list_position(hdr, 'HireDate')], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(nullif(f[list_position(hdr, 'HireDate')], ''), '%Y-%m-%d') AS DATE) END AS hire_date FROM ok)
SELECT file_name, line_no, hire_date, last_day(hire_date) AS month_end, CAST(month(hire_date) AS INTEGER) AS hire_month,
       CAST(hire_date - 1 AS DATE) AS day_before
FROM d
