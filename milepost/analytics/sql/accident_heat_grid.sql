SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       floor(longitude * cells_per_degree)::INTEGER AS cell_x, count(*) AS accidents,
       count(*) FILTER (mortos > 0) AS fatal_accidents, sum(mortos)::BIGINT AS total_mortos,
       sum(feridos_graves)::BIGINT AS total_feridos_graves
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM acidentes WHERE {{_has_coordinates}})
GROUP BY ALL
