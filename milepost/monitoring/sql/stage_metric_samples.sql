WITH entries AS (
    SELECT DISTINCT * FROM run_ledger
), durations AS (
    SELECT stage, duration_s FROM entries WHERE error_type IS NULL AND isfinite(duration_s)
), samples AS (
    SELECT 'rows_total' AS name, stage, source_year, sum(row_count)::DOUBLE AS value
    FROM entries WHERE row_count IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'errors_total' AS name, stage, error_type, count(*) AS value
    FROM entries WHERE error_type IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'last_success_timestamp_seconds' AS name, stage, epoch(max(finished_at)) AS value
    FROM entries WHERE error_type IS NULL AND duration_s IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'queue_depth' AS name, count(DISTINCT message_id) AS value FROM queue_messages
    UNION ALL BY NAME
    SELECT 'stage_duration_seconds_bucket' AS name, stage, le, count(*) FILTER (duration_s <= le) AS value
    FROM (SELECT *, unnest([1, 5, 10, 30, 60, 120, 300, 600, 'infinity'::DOUBLE]) AS le FROM durations) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'stage_duration_seconds_sum' AS name, stage, sum(duration_s) AS value FROM durations GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'stage_duration_seconds_count' AS name, stage, count(*) AS value FROM durations GROUP BY ALL
)
SELECT 'milepost_' || name AS metric, stage, source_year, error_type, le, value FROM samples
