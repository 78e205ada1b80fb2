SELECT *
FROM staff
WHERE EXISTS (SELECT 1 FROM staff_updates u WHERE u.employee_id = staff.employee_id AND u.updated_at > staff.updated_at)
