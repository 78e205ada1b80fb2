WITH src AS (SELECT * FROM staff_updates QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, department DESC NULLS LAST, age DESC NULLS LAST, first_name DESC NULLS LAST) = 1)
SELECT coalesce(t.employee_id, s.employee_id) AS employee_id, t.first_name, t.last_name, t.age,
       CASE WHEN s.employee_id IS NOT NULL THEN s.department ELSE t.department END AS department,
       CASE WHEN t.employee_id IS NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE t.created_at END AS created_at,
       CASE WHEN s.employee_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE t.updated_at END AS updated_at
FROM staff t FULL JOIN src s ON t.employee_id = s.employee_id
