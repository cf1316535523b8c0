SELECT uf, br, km_start, count(*) AS accidents, (sum(count(*)) OVER ())::BIGINT AS all_accidents
FROM ({{_road_accidents}})
GROUP BY uf, br, km_start
QUALIFY accidents * 1000 >= all_accidents
