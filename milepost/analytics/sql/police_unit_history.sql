WITH days AS (
    SELECT uf, municipio, br, km, data_inversa AS valid_from, arg_max(uop, id) AS uop
    FROM ({{_road_accidents}})
    WHERE municipio IS NOT NULL AND uop IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM days QUALIFY uop IS DISTINCT FROM lag(uop) OVER (PARTITION BY uf, municipio, br, km ORDER BY valid_from)
)
SELECT uf, municipio, br, km, (row_number() OVER location)::INTEGER AS version_no, uop, valid_from,
       lead(valid_from) OVER location AS valid_to
FROM changes
WINDOW location AS (PARTITION BY uf, municipio, br, km ORDER BY valid_from)
