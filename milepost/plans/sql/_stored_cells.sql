-- Every value of the eight tables as text, with the key of its row.
SELECT 'acidentes_raw' AS table_name, * FROM (SELECT id AS row_key, COLUMNS(*)::VARCHAR FROM acidentes_raw) {{_by_cell}}
UNION ALL SELECT 'acidentes', * FROM (SELECT id AS row_key, COLUMNS(*)::VARCHAR FROM acidentes) {{_by_cell}}
UNION ALL SELECT 'fato_acidente', * FROM (SELECT sk_acidente AS row_key, COLUMNS(*)::VARCHAR FROM fato_acidente) {{_by_cell}}
UNION ALL SELECT 'dim_tempo', * FROM (SELECT sk_tempo AS row_key, COLUMNS(*)::VARCHAR FROM dim_tempo) {{_by_cell}}
UNION ALL SELECT 'dim_localizacao', * FROM (SELECT sk_localizacao AS row_key, COLUMNS(*)::VARCHAR FROM dim_localizacao) {{_by_cell}}
UNION ALL SELECT 'dim_causa', * FROM (SELECT sk_causa AS row_key, COLUMNS(*)::VARCHAR FROM dim_causa) {{_by_cell}}
UNION ALL SELECT 'dim_tipo_acidente', * FROM (SELECT sk_tipo AS row_key, COLUMNS(*)::VARCHAR FROM dim_tipo_acidente) {{_by_cell}}
UNION ALL SELECT 'dim_condicao', * FROM (SELECT sk_condicao AS row_key, COLUMNS(*)::VARCHAR FROM dim_condicao) {{_by_cell}}
