WITH accidents AS ({{_road_accidents}}),
stretches AS (
    SELECT uf, br, ano, start AS km_start, count(*) FILTER (km >= start AND km < start + 5) AS accidents,
           (sum(mortos) FILTER (km >= start AND km < start + 5))::BIGINT AS total_mortos, count(*) AS road_accidents
    FROM (SELECT DISTINCT uf, br, ano, km AS start FROM accidents) JOIN accidents USING (uf, br, ano)
    GROUP BY uf, br, ano, start
)
SELECT * FROM stretches
QUALIFY row_number() OVER (PARTITION BY uf, br, ano ORDER BY accidents DESC, total_mortos DESC, km_start) = 1
