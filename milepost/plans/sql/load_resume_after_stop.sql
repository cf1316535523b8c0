WITH accidents AS (
    SELECT * FROM fato_acidente JOIN dim_tempo USING (sk_tempo) JOIN dim_localizacao USING (sk_localizacao)
    UNION ALL BY NAME
    SELECT year(data_inversa) AS ano, * FROM ({{_pending_accidents}})
)
{{_state_year_totals}}
