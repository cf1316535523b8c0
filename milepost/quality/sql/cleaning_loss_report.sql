WITH records AS ({{_bronze_records}}),
asked AS (
    SELECT origin, unnest(['data_inversa', 'horario', 'km', 'latitude', 'longitude', 'pessoas', 'mortos',
                           'feridos_graves', 'feridos_leves', 'ilesos', 'ignorados', 'feridos', 'veiculos']) AS field_name
    FROM records
), outcomes AS (
    SELECT asked.origin.source_file AS source_file, field_name,
           CASE WHEN name IS NULL THEN 'absent'
                WHEN coalesce(text, '') = '' THEN 'blank'
                WHEN CASE WHEN name = 'data_inversa' THEN as_date IS NULL
                          WHEN name = 'horario' THEN as_time IS NULL
                          WHEN name = 'km' THEN as_km IS NULL
                          WHEN name IN ('latitude', 'longitude') THEN as_degrees IS NULL
                          ELSE as_count IS NULL END THEN 'invalid'
                ELSE 'valid' END AS outcome
    FROM asked LEFT JOIN ({{_field_readings}}) AS found ON found.origin.id = asked.origin.id AND name = field_name
)
SELECT source_file, field_name, count(*) FILTER (outcome = 'absent') AS absent_rows,
       count(*) FILTER (outcome = 'blank') AS blank_rows, count(*) FILTER (outcome = 'valid') AS valid_rows,
       count(*) FILTER (outcome = 'invalid') AS invalid_rows
FROM outcomes
GROUP BY source_file, field_name
