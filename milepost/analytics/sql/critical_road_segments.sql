WITH segments AS (
    SELECT uf, br, {{_km_start}}, count(*) AS accidents, sum(mortos)::BIGINT AS total_mortos,
           sum(feridos_graves)::BIGINT AS total_feridos_graves
    FROM fato_acidente JOIN dim_localizacao USING (sk_localizacao)
    WHERE br IS NOT NULL AND km IS NOT NULL
    GROUP BY ALL
)
SELECT uf, (row_number() OVER worst_first)::INTEGER AS state_rank, * EXCLUDE (uf)
FROM segments
WINDOW worst_first AS (PARTITION BY uf ORDER BY total_mortos DESC, total_feridos_graves DESC, accidents DESC, br, km_start)
QUALIFY state_rank <= 10
