-- The records of files of any name.
SELECT source_file,
       row_number() OVER (PARTITION BY source_file ORDER BY line_id) AS row_ordinal,
       regexp_extract(source_file, '(?:^|/)acidentes_(\d{4})\.csv$', 1) AS source_year,
       header AS field_names,
       [CASE WHEN fields[place] NOT IN (
                 '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                 '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             THEN fields[place] END
        FOR place IN generate_series(1, len(header))] AS field_values
FROM ({{_file_lines}})
WHERE NOT is_header AND len(fields) <= len(header)
