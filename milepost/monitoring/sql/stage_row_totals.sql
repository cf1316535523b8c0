SELECT stage, source_year, count(*) AS entries, count(DISTINCT run_id) AS runs, sum(row_count)::BIGINT AS total_rows,
       (sum(sum(row_count)) OVER (PARTITION BY stage))::BIGINT AS stage_rows
FROM (SELECT DISTINCT * FROM run_ledger)
WHERE row_count IS NOT NULL
GROUP BY stage, source_year
