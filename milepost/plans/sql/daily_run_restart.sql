WITH silver AS MATERIALIZED ({{_cleaned_files}}),
facts AS (SELECT year(data_inversa) AS ano, * FROM silver WHERE uf IS NOT NULL)
SELECT 'acidentes_raw' AS table_name, count(*) AS row_count FROM ({{ingest_yearly_files}})
UNION ALL SELECT 'acidentes', count(*) FROM silver
UNION ALL SELECT 'fato_acidente', count(*) FROM facts
UNION ALL SELECT 'dim_tempo', count(DISTINCT data_inversa) FROM silver
UNION ALL SELECT 'dim_causa', count(DISTINCT causa_acidente) FROM silver
UNION ALL SELECT 'dim_tipo_acidente', count(DISTINCT tipo_acidente) FROM silver
UNION ALL SELECT 'dim_condicao', count(*) FROM (SELECT DISTINCT {{_condition_members}} FROM silver)
UNION ALL SELECT 'dim_localizacao', count(*) FROM (SELECT DISTINCT uf, municipio, br, km FROM facts)
UNION ALL SELECT 'mv_resumo_uf_ano', count(*) FROM (SELECT DISTINCT ano, uf FROM facts)
UNION ALL SELECT 'mv_top_causas', count(causa_acidente) FROM (SELECT DISTINCT ano, causa_acidente FROM facts)
