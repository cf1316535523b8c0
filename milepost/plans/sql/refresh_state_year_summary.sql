WITH accidents AS (
    SELECT * FROM fato_acidente JOIN dim_tempo USING (sk_tempo) JOIN dim_localizacao USING (sk_localizacao)
)
{{_state_year_totals}}
