WITH cells AS (
    SELECT uf, br, tipo_pista, fase_dia, condicao_metereologica,
           count(*) FILTER (mortos > 0) AS a, count(*) FILTER (mortos <= 0) AS b
    FROM acidentes
    WHERE condicao_metereologica <> 'Ignorado'
    GROUP BY ALL
), tables AS (
    SELECT *, sum(a) OVER stratum - a AS c, sum(b) OVER stratum - b AS d, sum(a) OVER () AS all_a, sum(b) OVER () AS all_b
    FROM cells
    WINDOW stratum AS (PARTITION BY uf, br, tipo_pista, fase_dia)
)
SELECT condicao_metereologica, sum(a + b)::BIGINT AS accidents, sum(a)::BIGINT AS fatal_accidents,
       sum(a) * (all_b - sum(b)) / nullif(sum(b) * (all_a - sum(a)), 0) AS crude_odds_ratio,
       sum(a * d / (a + b + c + d)) / nullif(sum(b * c / (a + b + c + d)), 0) AS adjusted_odds_ratio
FROM tables
GROUP BY condicao_metereologica, all_a, all_b
