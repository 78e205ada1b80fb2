SELECT country, CAST(row_number() OVER (ORDER BY country <> 'Estova', country) AS INTEGER) AS position
FROM (SELECT DISTINCT country FROM stock_feed)
