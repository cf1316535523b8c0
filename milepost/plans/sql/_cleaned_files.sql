-- The silver rows that the files of 2021 to 2023 give.
WITH records AS (
    SELECT {'source_file': source_file, 'row_ordinal': row_ordinal} AS origin,
           [{'name': replace(regexp_replace(lower(pair[1]), {{_white_space}}, '', 'g'), ' ', '_'), 'text': pair[2]}
            FOR pair IN list_zip(field_names, field_values)] AS fields
    FROM ({{ingest_yearly_files}})
)
SELECT * FROM ({{_cleaned_records}})
