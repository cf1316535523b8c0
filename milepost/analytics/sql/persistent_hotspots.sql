WITH critical AS (
    SELECT uf, br, km_start, ano, count(*) AS accidents, sum(mortos) AS mortos,
           rank() OVER (PARTITION BY uf, ano ORDER BY count(*) DESC) AS place
    FROM ({{_road_accidents}})
    GROUP BY uf, br, km_start, ano
    QUALIFY place <= (count(*) OVER (PARTITION BY uf, ano) + 9) // 10
)
SELECT uf, br, km_start, min(ano) AS first_year, max(ano) AS last_year, sum(accidents)::BIGINT AS accidents,
       sum(mortos)::BIGINT AS total_mortos, min(place)::INTEGER AS best_rank
FROM (SELECT *, ano - row_number() OVER (PARTITION BY uf, br, km_start ORDER BY ano) AS run FROM critical)
GROUP BY uf, br, km_start, run
HAVING count(*) >= 3
