WITH closed AS (
    SELECT message_id, published_at,
           regexp_extract(body, '^\s*\[\s*\{(?:"(?:[^"\\]|\\.)*"|[^"{}])*\}(?:\s*,\s*\{(?:"(?:[^"\\]|\\.)*"|[^"{}])*\})*')
               || ']' AS body
    FROM ({{_judged_messages}})
    WHERE error_type = 'invalid_json'
), readable AS (
    SELECT *, regexp_extract_all(body, '\{(?:"(?:[^"\\]|\\.)*"|[^"{}])*\}') AS objects FROM closed WHERE json_valid(body)
), records AS (
    SELECT {'message_id': message_id, 'published_at': published_at, 'record_no': record_no} AS origin,
           {{_json_fields}} AS fields
    FROM (SELECT *, generate_subscripts(objects, 1)::INTEGER AS record_no, unnest(objects) AS raw_data FROM readable)
)
SELECT origin.*, * EXCLUDE (origin, accident_no) FROM ({{_cleaned_records}})
