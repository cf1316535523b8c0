WITH RECURSIVE dense AS (
    SELECT cell_y, cell_x, accidents, total_mortos
    FROM ({{accident_heat_grid}})
    WHERE cells_per_degree = 100
    QUALIFY accidents * count(*) OVER () >= sum(accidents) OVER ()
), reached(from_y, from_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM dense
    UNION
    SELECT from_y, from_x, cell_y, cell_x
    FROM reached JOIN dense ON cell_y BETWEEN y - 1 AND y + 1 AND cell_x BETWEEN x - 1 AND x + 1
)
SELECT from_y AS cell_y, from_x AS cell_x, max(accidents) FILTER (y = from_y AND x = from_x) AS accidents,
       min(y) AS cluster_y, first(x ORDER BY y, x) AS cluster_x, count(*) AS cluster_cells,
       sum(accidents)::BIGINT AS cluster_accidents, sum(total_mortos)::BIGINT AS cluster_mortos
FROM reached JOIN dense ON cell_y = y AND cell_x = x
GROUP BY from_y, from_x
