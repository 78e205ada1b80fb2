WITH headers AS (
  SELECT DISTINCT file_name, string_split(line, ',') AS names
  FROM landed_lines
  WHERE line_no = 1 AND starts_with(file_name, 'emp_') AND ends_with(file_name, '.csv')
), pairs AS (
  SELECT file_name, names, lag(file_name) OVER w AS previous_file, lag(names) OVER w AS previous_names
  FROM headers
  WINDOW w AS (ORDER BY file_name)
), compared AS (
  SELECT file_name, previous_file,
    list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(previous_names, x)))) AS added_columns,
    list_sort(list_distinct(list_filter(previous_names, lambda x: NOT list_contains(names, x)))) AS removed_columns
  FROM pairs
  WHERE previous_file IS NOT NULL
)
SELECT *
FROM compared
WHERE len(added_columns) + len(removed_columns) > 0
