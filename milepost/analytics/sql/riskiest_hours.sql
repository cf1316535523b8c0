WITH hours AS (
    SELECT uf, dia_semana_num, TRY_CAST(horario[1:2] AS INTEGER) AS hora, count(*) AS accidents,
           count(*) FILTER (mortos > 0) AS fatal_accidents, sum(mortos)::BIGINT AS total_mortos
    FROM fato_acidente JOIN dim_tempo USING (sk_tempo) JOIN dim_localizacao USING (sk_localizacao)
    WHERE regexp_full_match(horario, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    GROUP BY ALL
)
SELECT *, fatal_accidents / accidents AS fatal_share, (row_number() OVER worst_first)::INTEGER AS state_rank
FROM hours
WINDOW worst_first AS (PARTITION BY uf ORDER BY fatal_accidents DESC, accidents DESC, dia_semana_num, hora)
