WITH hot AS (
    SELECT uf, br, floor(km)::INTEGER AS cell, count(*) AS accidents, sum(mortos) AS mortos
    FROM ({{_road_accidents}})
    GROUP BY uf, br, cell
    QUALIFY 2 * accidents * count(*) OVER (PARTITION BY uf, br) >= 3 * sum(accidents) OVER (PARTITION BY uf, br)
)
SELECT uf, br, min(cell) AS first_km, max(cell) AS last_km, sum(accidents)::BIGINT AS accidents,
       sum(mortos)::BIGINT AS total_mortos, first(cell ORDER BY accidents DESC, cell) AS peak_km
FROM (SELECT *, cell - row_number() OVER (PARTITION BY uf, br ORDER BY cell) AS corridor FROM hot)
GROUP BY uf, br, corridor
