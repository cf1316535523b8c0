WITH messages AS (
    SELECT *,
           count(*) FILTER (status = 'loaded') OVER (ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               // ((count(*) OVER () + 3) // 4) + 1 AS reached_in
    FROM ({{transform_resume_after_stop}})
)
SELECT message_id, status, reached_in::INTEGER AS run_no, silver_rows FROM messages WHERE reached_in <= 2
UNION ALL
SELECT message_id, 'waiting', NULL, 0 FROM messages WHERE reached_in > 2
