SELECT req_offset, fetched_at, CAST(b - 1 AS INTEGER) AS batch_no, CAST(p - 1 AS INTEGER) AS pos,
       record_batches[b][p] AS record_id
FROM api_pages, range(1, len(record_batches) + 1) t(b), range(1, len(record_batches[b]) + 1) u(p)
