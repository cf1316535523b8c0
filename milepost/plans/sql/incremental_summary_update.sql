SELECT table_name, ano, uf, causa_acidente, categoria_causa, total_acidentes, total_mortos, total_feridos_graves,
       total_feridos_leves, total_veiculos, media_mortos_por_acidente
FROM (
    SELECT 'mv_resumo_uf_ano' AS table_name, * FROM ({{refresh_state_year_summary}})
    UNION ALL BY NAME
    SELECT 'mv_top_causas' AS table_name, * FROM ({{refresh_cause_year_summary}})
)
