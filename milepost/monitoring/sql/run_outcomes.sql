WITH runs AS (
    SELECT run_id,
           CASE WHEN count(DISTINCT stage) FILTER (duration_s IS NOT NULL AND error_type IS NULL
                                                   AND stage IN ('ingestion', 'transform', 'load', 'quality')) = 4
                THEN 'succeeded'
                WHEN max(attempt) FILTER (duration_s IS NOT NULL AND error_type IS NOT NULL) >= 4 THEN 'failed'
                ELSE 'stopped' END AS status,
           count(duration_s) FILTER (error_type IS NOT NULL) AS failed_attempts,
           coalesce(sum(row_count) FILTER (stage = 'ingestion'), 0)::BIGINT AS rows_ingested,
           coalesce(sum(row_count) FILTER (stage = 'load'), 0)::BIGINT AS rows_loaded,
           max(finished_at) AS last_report_at
    FROM (SELECT DISTINCT * FROM run_ledger)
    GROUP BY run_id
)
SELECT * EXCLUDE (last_report_at), CASE WHEN status = 'succeeded' THEN rows_ingested - rows_loaded END AS rows_lost,
       last_report_at
FROM runs
