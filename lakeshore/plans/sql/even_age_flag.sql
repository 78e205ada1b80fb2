SELECT employee_id, age, age % 2 = 0 AS is_even FROM staff
