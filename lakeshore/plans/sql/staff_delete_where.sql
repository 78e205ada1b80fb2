SELECT * FROM staff WHERE NOT coalesce(department = 'Audit' AND age > 60, false)
