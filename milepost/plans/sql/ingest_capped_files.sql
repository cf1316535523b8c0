SELECT * FROM ({{ingest_yearly_files}}) WHERE row_ordinal <= 50
