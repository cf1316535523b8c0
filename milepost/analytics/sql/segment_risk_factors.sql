WITH counts AS (
    SELECT uf, br, km_start, attribute, trait, count(*) AS accidents
    FROM (
        UNPIVOT ({{_road_accidents}})
        ON tipo_acidente, fase_dia, condicao_metereologica, sentido_via INTO NAME attribute VALUE trait
    )
    WHERE trait <> 'Ignorado'
    GROUP BY ALL
), compared AS (
    SELECT *, sum(accidents) OVER (PARTITION BY uf, br, km_start, attribute)::BIGINT AS segment_accidents,
           sum(accidents) OVER (PARTITION BY uf, attribute, trait) / sum(accidents) OVER (PARTITION BY uf, attribute)
               AS state_share
    FROM counts
)
SELECT * EXCLUDE (state_share), segment_accidents * state_share AS expected,
       (accidents - expected) / nullif(sqrt(expected * (1 - state_share)), 0) AS z_score
FROM compared
WHERE accidents >= 5 AND z_score >= 3
