WITH src AS (SELECT * FROM staff_updates QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, department DESC NULLS LAST, age DESC NULLS LAST, first_name DESC NULLS LAST) = 1)
SELECT coalesce(t.employee_id, s.employee_id) AS employee_id,
       CASE WHEN t.employee_id IS NULL THEN s.first_name ELSE t.first_name END AS first_name,
       t.last_name,
       CASE WHEN t.employee_id IS NULL THEN s.age ELSE t.age END AS age,
       CASE WHEN t.employee_id IS NULL OR (s.employee_id IS NOT NULL AND s.updated_at > t.updated_at) THEN s.department ELSE t.department END AS department,
       t.created_at,
       CASE WHEN t.employee_id IS NULL OR (s.employee_id IS NOT NULL AND s.updated_at > t.updated_at) THEN s.updated_at ELSE t.updated_at END AS updated_at
FROM staff t FULL JOIN src s ON t.employee_id = s.employee_id
