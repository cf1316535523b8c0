SELECT stage, count(*) AS duration_count, sum(duration_s) AS duration_sum,
       count(*) FILTER (duration_s <= 1) AS le_1, count(*) FILTER (duration_s <= 5) AS le_5,
       count(*) FILTER (duration_s <= 10) AS le_10, count(*) FILTER (duration_s <= 30) AS le_30,
       count(*) FILTER (duration_s <= 60) AS le_60, count(*) FILTER (duration_s <= 120) AS le_120,
       count(*) FILTER (duration_s <= 300) AS le_300, count(*) FILTER (duration_s <= 600) AS le_600
FROM (SELECT DISTINCT * FROM run_ledger)
WHERE error_type IS NULL AND isfinite(duration_s)
GROUP BY stage
