SELECT * FROM staff
WHERE (SELECT count(*) FROM staff WHERE age > 60 AND department = 'Compliance') > 0
   OR NOT coalesce(age > 60, false)
