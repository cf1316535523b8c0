WITH declared AS (
    SELECT table_name, column_name,
           ordinal_position = 1 OR table_name || '.' || column_name IN (
               'acidentes_raw.raw_data', 'dim_tempo.data_completa', 'dim_causa.causa_acidente', 'dim_tipo_acidente.tipo_acidente'
           ) AS required
    FROM ({{_stored_columns}})
)
SELECT table_name, column_name, required, count(row_key) AS checked_rows, count(row_key) - count(cell) AS null_rows,
       min(row_key) FILTER (cell IS NULL) AS first_null_key, NOT required OR null_rows = 0 AS passed
FROM declared LEFT JOIN ({{_stored_cells}}) USING (table_name, column_name)
GROUP BY table_name, column_name, required
