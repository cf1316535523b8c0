SELECT * FROM acidentes WHERE uf IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fato_acidente WHERE source_id = id)
