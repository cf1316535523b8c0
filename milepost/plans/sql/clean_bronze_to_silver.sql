WITH records AS ({{_bronze_records}})
SELECT origin.id AS id, * EXCLUDE (origin, accident_no) FROM ({{_cleaned_records}})
