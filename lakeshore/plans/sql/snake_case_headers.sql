WITH n AS (SELECT DISTINCT unnest(string_split(line, ',')) AS column_name FROM landed_lines
           WHERE line_no = 1 AND file_name LIKE 'emp\_%.csv' ESCAPE '\')
SELECT column_name,
       lower(regexp_replace(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')) AS snake_name
FROM n
