SELECT * FROM staff WHERE department IS NOT NULL
