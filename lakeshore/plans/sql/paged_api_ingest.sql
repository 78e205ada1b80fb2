WITH pages AS (SELECT * FROM api_pages WHERE status_code = 200
               QUALIFY row_number() OVER (PARTITION BY req_offset ORDER BY fetched_at DESC) = 1),
e AS (SELECT req_offset, i, json_extract(body, '$[' || i || ']') AS rec
      FROM pages, range(0, CAST(json_array_length(body) AS BIGINT)) t(i))
SELECT req_offset, CAST(i AS INTEGER) AS position, json_extract_string(rec, '$.field1') AS field1,
       CASE WHEN json_type(rec, '$.field2') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(rec, '$.field2') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract_string(rec, '$.field2') AS INTEGER) END AS field2
FROM e
