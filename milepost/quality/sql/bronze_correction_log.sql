WITH fields AS (
    SELECT origin.id AS id, field.name AS name, field.text AS text
    FROM (SELECT origin, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM ({{_bronze_records}}))
    QUALIFY row_number() OVER (PARTITION BY origin.id, field.name ORDER BY place DESC) = 1
), resent AS (
    SELECT id AS bronze_id, text AS accident_no, lag(id) OVER (PARTITION BY text ORDER BY id) AS previous_id
    FROM fields
    WHERE name = 'id' AND text IS NOT NULL
    QUALIFY previous_id IS NOT NULL
)
SELECT bronze_id, name AS field_name, accident_no, previous_id,
       max(text) FILTER (id = previous_id) AS old_value, max(text) FILTER (id = bronze_id) AS new_value
FROM (SELECT *, unnest([previous_id, bronze_id]) AS id FROM resent) JOIN fields USING (id)
WHERE NOT starts_with(name, '_')
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
