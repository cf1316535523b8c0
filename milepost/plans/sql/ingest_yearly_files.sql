SELECT * FROM ({{_file_records}}) WHERE source_year IN ('2021', '2022', '2023')
