WITH gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY uf, br ORDER BY moment, id) AS gap FROM ({{_timed_accidents}})
), bursts AS (
    SELECT *, count(*) FILTER (gap >= 3600) OVER (PARTITION BY uf, br ORDER BY moment, id) AS burst FROM gaps
)
SELECT uf, br, to_timestamp(min(moment)) AS started_at, to_timestamp(max(moment)) AS ended_at, count(*) AS accidents,
       sum(mortos)::BIGINT AS total_mortos
FROM bursts
GROUP BY uf, br, burst
HAVING count(*) >= 3
