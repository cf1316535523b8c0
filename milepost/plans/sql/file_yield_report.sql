SELECT source_file, count(*) AS ingested, count(data_inversa) AS cleaned, count(uf) AS loaded
FROM ({{ingest_yearly_files}})
LEFT JOIN (SELECT origin.source_file, origin.row_ordinal, data_inversa, uf FROM ({{_cleaned_files}}))
    USING (source_file, row_ordinal)
GROUP BY source_file
