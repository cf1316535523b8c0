SELECT to_timestamp((floor(epoch(finished_at) / 3600) - hours_back) * 3600) AS window_start, stage, count(*) AS entries,
       count(error_type) AS errors, coalesce(sum(row_count), 0)::BIGINT AS total_rows,
       coalesce(sum(duration_s) FILTER (error_type IS NULL AND isfinite(duration_s)), 0) AS duration_sum
FROM (SELECT DISTINCT *, unnest(range(6)) AS hours_back FROM run_ledger)
GROUP BY ALL
