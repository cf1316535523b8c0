WITH segments AS (
    SELECT uf, br, km_start, count(*) FILTER (mortos > 0 OR feridos_graves > 0) AS observed
    FROM ({{_road_accidents}})
    GROUP BY ALL
), weighted AS (
    SELECT *, avg(observed) OVER road AS road_mean,
           CASE WHEN var_pop(observed) OVER road > road_mean THEN road_mean / var_pop(observed) OVER road ELSE 1 END AS weight
    FROM segments
    WINDOW road AS (PARTITION BY uf, br)
)
SELECT *, weight * road_mean + (1 - weight) * observed AS expected FROM weighted
