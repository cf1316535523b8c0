SELECT stage, error_type, count(*) AS errors, count(duration_s) AS fatal_errors, max(finished_at) AS last_error_at,
       (sum(count(*)) OVER (PARTITION BY stage))::BIGINT AS stage_errors
FROM (SELECT DISTINCT * FROM run_ledger)
WHERE error_type IS NOT NULL
GROUP BY stage, error_type
