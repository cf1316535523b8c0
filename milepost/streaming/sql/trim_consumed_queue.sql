WITH messages AS (
    SELECT message_id, error_type, 3 * (row_number() OVER (ORDER BY message_id) - 1) // count(*) OVER () + 1 AS wave
    FROM ({{_judged_messages}})
), yields AS (
    SELECT message_id, count(*) AS records, count(uf) AS accidents, sum(mortos) FILTER (uf IS NOT NULL) AS mortos
    FROM ({{transform_queue_to_silver}})
    GROUP BY message_id
), phases(phase, arrived, consumed, followed) AS (
    VALUES (1, 2, 2, 1), (2, 3, 2, 3), (3, 3, 3, 3)
)
SELECT phase,
       count(message_id) FILTER (wave > least(consumed, followed)) AS queued_messages,
       min(message_id) FILTER (wave > least(consumed, followed)) AS first_queued_id,
       coalesce(sum(records) FILTER (wave <= consumed), 0)::BIGINT AS silver_rows,
       count(error_type) FILTER (wave <= consumed) AS rejected_messages,
       coalesce(sum(accidents) FILTER (wave <= followed), 0)::BIGINT AS live_accidents,
       coalesce(sum(mortos) FILTER (wave <= followed), 0)::BIGINT AS live_mortos
FROM phases LEFT JOIN messages ON wave <= arrived LEFT JOIN yields USING (message_id)
GROUP BY phase
