SELECT source_file, count(DISTINCT row_ordinal) AS records, max(row_ordinal) AS last_ordinal,
       count(*) - count(value) AS null_values, coalesce(sum(length(value)), 0)::BIGINT AS value_chars
FROM (SELECT source_file, row_ordinal, unnest(field_values) AS value FROM ({{_file_records}}))
GROUP BY source_file
