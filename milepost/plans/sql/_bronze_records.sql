SELECT {'id': id, 'source_file': source_file} AS origin, {{_json_fields}} AS fields
FROM acidentes_raw
WHERE CASE WHEN json_valid(raw_data) THEN json_type(raw_data) END = 'OBJECT'
