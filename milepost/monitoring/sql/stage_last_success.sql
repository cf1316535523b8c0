WITH successes AS (
    SELECT stage, finished_at AS last_success_at, run_id
    FROM run_ledger
    WHERE duration_s IS NOT NULL AND error_type IS NULL
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY finished_at DESC, entry_id DESC) = 1
)
SELECT stage, last_success_at, run_id,
       (SELECT count(DISTINCT entry_id)
        FROM run_ledger AS failure
        WHERE failure.stage = stages.stage AND duration_s IS NOT NULL AND error_type IS NOT NULL
          AND (last_success_at IS NULL OR finished_at > last_success_at)) AS failures_since
FROM (SELECT DISTINCT stage FROM run_ledger) AS stages LEFT JOIN successes USING (stage)
