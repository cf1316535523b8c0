WITH anchors AS (
    SELECT uf, br, km, list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude,
           list_sort(list(longitude))[(count(*) + 1) // 2] AS longitude
    FROM ({{_road_accidents}})
    WHERE {{_has_coordinates}}
    GROUP BY uf, br, km
), bracketed AS (
    SELECT id, below, above,
           CASE WHEN above.km = below.km THEN 0 ELSE (a.km - below.km)::DOUBLE / (above.km - below.km)::DOUBLE END AS part
    FROM (SELECT * FROM ({{_road_accidents}}) WHERE NOT {{_has_coordinates}}) AS a
    ASOF LEFT JOIN anchors AS below ON a.uf = below.uf AND a.br = below.br AND a.km >= below.km
    ASOF LEFT JOIN anchors AS above ON a.uf = above.uf AND a.br = above.br AND a.km <= above.km
)
SELECT id, below.km AS km_below, above.km AS km_above,
       below.latitude::DOUBLE + (above.latitude - below.latitude)::DOUBLE * part AS latitude,
       below.longitude::DOUBLE + (above.longitude - below.longitude)::DOUBLE * part AS longitude
FROM bracketed
