SELECT employee_id, first_name, last_name, age,
       CASE WHEN coalesce(department = 'Finance' AND age < 30, false) THEN 'New_Finance' ELSE department END AS department,
       created_at,
       CASE WHEN coalesce(department = 'Finance' AND age < 30, false) THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at
FROM staff
