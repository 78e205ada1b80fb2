SELECT employee_id, last_name AS surname, first_name, department, age, CAST(NULL AS VARCHAR) AS grade, created_at, updated_at
FROM staff
