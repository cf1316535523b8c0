WITH stored(table_name, layer, row_count) AS (
    SELECT 'acidentes_raw', 'bronze', count(*) FROM acidentes_raw
    UNION ALL SELECT 'acidentes', 'silver', count(*) FROM acidentes
    UNION ALL SELECT 'fato_acidente', 'gold', count(*) FROM fato_acidente
    UNION ALL SELECT 'dim_tempo', 'gold', count(*) FROM dim_tempo
    UNION ALL SELECT 'dim_localizacao', 'gold', count(*) FROM dim_localizacao
    UNION ALL SELECT 'dim_causa', 'gold', count(*) FROM dim_causa
    UNION ALL SELECT 'dim_tipo_acidente', 'gold', count(*) FROM dim_tipo_acidente
    UNION ALL SELECT 'dim_condicao', 'gold', count(*) FROM dim_condicao
)
SELECT table_name, layer, list(column_name ORDER BY ordinal_position) AS column_names, row_count
FROM stored JOIN information_schema.columns USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'mv_resumo_uf_ano', 'gold',
       ['ano', 'uf', 'total_acidentes', 'total_mortos', 'total_feridos_graves', 'total_feridos_leves',
        'total_veiculos', 'media_mortos_por_acidente'],
       count(*)
FROM ({{refresh_state_year_summary}})
UNION ALL
SELECT 'mv_top_causas', 'gold', ['ano', 'causa_acidente', 'categoria_causa', 'total_acidentes', 'total_mortos'], count(*)
FROM ({{refresh_cause_year_summary}})
