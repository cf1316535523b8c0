SELECT fase_dia, condicao_metereologica, tipo_pista, tracado_via, uso_solo, sentido_via, count(*) AS accidents,
       count(*) FILTER (mortos > 0) AS fatal_accidents, sum(mortos)::BIGINT AS total_mortos,
       sum(feridos_graves)::BIGINT AS total_feridos_graves, {{_deaths_per_accident}} AS media_mortos_por_acidente
FROM fato_acidente JOIN dim_condicao USING (sk_condicao)
GROUP BY CUBE (fase_dia, condicao_metereologica, tipo_pista, tracado_via, uso_solo, sentido_via)
HAVING count(*) > 0
