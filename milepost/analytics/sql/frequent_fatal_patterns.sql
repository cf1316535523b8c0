WITH baskets AS (
    SELECT id, mortos > 0 AS fatal, list_sort(list(name || '=' || value)) AS items
    FROM (UNPIVOT acidentes
          ON causa_acidente, tipo_acidente, fase_dia, condicao_metereologica, tipo_pista, tracado_via, uso_solo)
    WHERE value <> 'Ignorado'
    GROUP BY ALL
), subsets AS (
    SELECT fatal, list_filter(items, lambda item, place: (choice >> (place - 1)) & 1 = 1) AS pattern
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS choice FROM baskets)
)
SELECT pattern, count(*) FILTER (fatal) AS fatal_accidents, count(*) AS accidents,
       fatal_accidents / accidents / any_value((SELECT avg((mortos > 0)::INTEGER) FROM acidentes)) AS lift
FROM subsets
GROUP BY pattern
HAVING fatal_accidents >= 3 AND 50 * fatal_accidents >= (SELECT count(*) FROM acidentes WHERE mortos > 0)
