SELECT message_id, CASE WHEN error_type IS NULL THEN 'loaded' ELSE 'rejected' END AS status,
       count(record_no) AS silver_rows, coalesce(sum(mortos), 0)::BIGINT AS total_mortos
FROM ({{_judged_messages}}) LEFT JOIN ({{transform_queue_to_silver}}) USING (message_id)
GROUP BY ALL
