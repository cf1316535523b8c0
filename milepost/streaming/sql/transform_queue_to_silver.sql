WITH good AS (
    SELECT message_id, regexp_extract_all(body, '\{(?:"(?:[^"\\]|\\.)*"|[^"{}])*\}') AS objects
    FROM ({{_judged_messages}})
    WHERE error_type IS NULL
), records AS (
    SELECT {'message_id': message_id, 'record_no': record_no} AS origin, {{_json_fields}} AS fields
    FROM (SELECT message_id, generate_subscripts(objects, 1)::INTEGER AS record_no, unnest(objects) AS raw_data FROM good)
)
SELECT origin.message_id AS message_id, origin.record_no AS record_no, * EXCLUDE (origin, accident_no)
FROM ({{_cleaned_records}})
