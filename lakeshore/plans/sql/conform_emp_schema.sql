WITH lines AS (SELECT * FROM landed_lines WHERE file_name LIKE 'emp\_%.csv' ESCAPE '\'),
h AS (SELECT file_name, string_split(line, ',') AS hdr FROM lines WHERE line_no = 1),
r AS (SELECT l.file_name, l.line_no, l.line, string_split(l.line, ',') AS f, h.hdr
      FROM lines l LEFT JOIN h USING (file_name) WHERE l.line_no <> 1 AND trim(l.line) <> ''),
ok AS (SELECT * FROM r WHERE len(f) = len(hdr)),
u AS (SELECT file_name, line_no, hdr, CASE WHEN list_contains(hdr, 'EmployeeID') THEN nullif(f[list_position(hdr, 'EmployeeID')], '') END AS EmployeeID, CASE WHEN list_contains(hdr, 'FirstName') THEN nullif(f[list_position(hdr, 'FirstName')], '') END AS FirstName, CASE WHEN list_contains(hdr, 'LastName') THEN nullif(f[list_position(hdr, 'LastName')], '') END AS LastName, CASE WHEN list_contains(hdr, 'Age') THEN nullif(f[list_position(hdr, 'Age')], '') END AS Age, CASE WHEN list_contains(hdr, 'Salary') THEN nullif(f[list_position(hdr, 'Salary')], '') END AS Salary, CASE WHEN list_contains(hdr, 'Department') THEN nullif(f[list_position(hdr, 'Department')], '') END AS Department, CASE WHEN list_contains(hdr, 'Phone') THEN nullif(f[list_position(hdr, 'Phone')], '') END AS Phone, CASE WHEN list_contains(hdr, 'HireDate') THEN nullif(f[list_position(hdr, 'HireDate')], '') END AS HireDate, CASE WHEN list_contains(hdr, 'Email') THEN nullif(f[list_position(hdr, 'Email')], '') END AS Email FROM ok),
c AS (SELECT *, CASE WHEN regexp_full_match(EmployeeID, '[+-]?[0-9]+') THEN TRY_CAST(EmployeeID AS BIGINT) END AS t_employee_id, CASE WHEN regexp_full_match(Age, '[+-]?[0-9]+') THEN TRY_CAST(Age AS INTEGER) END AS t_age, CASE WHEN regexp_full_match(Salary, '[+-]?[0-9]+') THEN TRY_CAST(Salary AS INTEGER) END AS t_salary,
             CASE WHEN regexp_full_match(HireDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(HireDate, '%Y-%m-%d') AS DATE) END AS t_hire_date FROM u)
SELECT file_name, line_no, t_employee_id AS employee_id, FirstName AS first_name, LastName AS last_name,
       t_age AS age, t_salary AS salary,
       Department AS department, Phone AS phone, t_hire_date AS hire_date,
       CASE WHEN list_contains(hdr, 'Email') THEN Email ELSE 'unknown' END AS email,
       list_sort(list_filter([CASE WHEN EmployeeID IS NOT NULL AND t_employee_id IS NULL THEN 'employee_id' END,
                              CASE WHEN Age IS NOT NULL AND t_age IS NULL THEN 'age' END,
                              CASE WHEN Salary IS NOT NULL AND t_salary IS NULL THEN 'salary' END,
                              CASE WHEN HireDate IS NOT NULL AND t_hire_date IS NULL THEN 'hire_date' END],
                             lambda x: x IS NOT NULL)) AS bad_fields
FROM c
