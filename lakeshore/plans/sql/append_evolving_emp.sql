WITH lines AS (SELECT * FROM landed_lines WHERE file_name LIKE 'emp\_%.csv' ESCAPE '\'),
h AS (SELECT file_name, string_split(line, ',') AS hdr FROM lines WHERE line_no = 1),
r AS (SELECT l.file_name, l.line_no, l.line, string_split(l.line, ',') AS f, h.hdr
      FROM lines l LEFT JOIN h USING (file_name) WHERE l.line_no <> 1 AND trim(l.line) <> ''),
ok AS (SELECT * FROM r WHERE len(f) = len(hdr))
SELECT file_name, line_no, CASE WHEN list_contains(hdr, 'EmployeeID') THEN nullif(f[list_position(hdr, 'EmployeeID')], '') END AS EmployeeID, CASE WHEN list_contains(hdr, 'FirstName') THEN nullif(f[list_position(hdr, 'FirstName')], '') END AS FirstName, CASE WHEN list_contains(hdr, 'LastName') THEN nullif(f[list_position(hdr, 'LastName')], '') END AS LastName, CASE WHEN list_contains(hdr, 'Age') THEN nullif(f[list_position(hdr, 'Age')], '') END AS Age, CASE WHEN list_contains(hdr, 'Salary') THEN nullif(f[list_position(hdr, 'Salary')], '') END AS Salary, CASE WHEN list_contains(hdr, 'Department') THEN nullif(f[list_position(hdr, 'Department')], '') END AS Department, CASE WHEN list_contains(hdr, 'Phone') THEN nullif(f[list_position(hdr, 'Phone')], '') END AS Phone, CASE WHEN list_contains(hdr, 'HireDate') THEN nullif(f[list_position(hdr, 'HireDate')], '') END AS HireDate, CASE WHEN list_contains(hdr, 'Email') THEN nullif(f[list_position(hdr, 'Email')], '') END AS Email FROM ok WHERE file_name LIKE 'emp\_202406%' ESCAPE '\' OR file_name LIKE 'emp\_202407%' ESCAPE '\'
