SELECT source_file, batch_no, count(*)::INTEGER AS record_count, min(id) AS first_id, max(id) AS last_id,
       '[' || string_agg(raw_data, ', ' ORDER BY id) || ']' AS body
FROM (SELECT *, (row_number() OVER (PARTITION BY source_file ORDER BY id) + 499) // 500 AS batch_no FROM acidentes_raw)
GROUP BY source_file, batch_no
