WITH l AS (SELECT * FROM landed_lines WHERE file_name LIKE 'emp\_%.csv' ESCAPE '\'),
h AS (SELECT file_name, string_split(line, ',') AS names FROM l WHERE line_no = 1),
c AS (SELECT l.file_name, CASE WHEN l.line_no = 1 THEN 'header' WHEN regexp_full_match(line, '\s*') THEN 'blank'
        WHEN names IS NULL OR len(string_split(line, ',')) <> len(names) THEN 'malformed'
        WHEN coalesce(string_split(line, ',')[list_position(names, 'EmployeeID')], '') = '' OR coalesce(string_split(line, ',')[list_position(names, 'FirstName')], '') = '' THEN 'incomplete'
        ELSE 'loaded' END AS class FROM l LEFT JOIN h USING (file_name))
SELECT file_name, string_split(file_name, '_')[2] AS edl_eff_dt, count(*) AS total_lines, count(*) FILTER (class = 'blank') AS blank_lines,
       count(*) FILTER (class = 'malformed') AS malformed_lines, count(*) FILTER (class = 'incomplete') AS incomplete_lines, count(*) FILTER (class = 'loaded') AS loaded_lines
FROM c GROUP BY file_name
