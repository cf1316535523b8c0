-- Every non-empty line, split into unquoted fields, next to its file's header.
WITH decoded AS (
    SELECT source_file, line_id,
           array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line), '..')], '') AS text
    FROM csv_lines
    WHERE octet_length(line) > 0
), split AS (
    SELECT source_file, line_id,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM decoded
)
SELECT *, first_value(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM split
WINDOW in_file AS (PARTITION BY source_file ORDER BY line_id)
