SELECT table_name, column_name, ordinal_position, data_type
FROM information_schema.columns
WHERE table_name IN ('acidentes_raw', 'acidentes', 'fato_acidente') OR starts_with(table_name, 'dim_')
