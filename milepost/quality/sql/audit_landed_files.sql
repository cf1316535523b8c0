WITH files AS (
    SELECT source_file,
           [replace(regexp_replace(lower(name), {{_white_space}}, '', 'g'), ' ', '_') FOR name IN header] AS names,
           count(*) - 1 AS data_lines, count(*) FILTER (len(fields) < len(header)) AS short_lines,
           count(*) FILTER (len(fields) > len(header)) AS long_lines
    FROM ({{_file_lines}})
    GROUP BY source_file, header
), expected AS (
    SELECT list(column_name) AS wanted
    FROM information_schema.columns
    WHERE table_name = 'acidentes' AND column_name NOT IN ('id', 'processed_at')
)
SELECT source_file, names IS NOT NULL AS has_header, coalesce(data_lines, 0) AS data_lines,
       coalesce(short_lines, 0) AS short_lines, coalesce(long_lines, 0) AS long_lines,
       CASE WHEN names IS NOT NULL THEN list_sort([name FOR name IN wanted IF NOT list_contains(names, name)]) END
           AS missing_columns,
       list_sort(list_distinct([name FOR name IN names IF NOT list_contains(wanted, name)])) AS extra_columns
FROM (SELECT DISTINCT source_file, (SELECT wanted FROM expected) AS wanted FROM csv_lines)
LEFT JOIN files USING (source_file)
