WITH timed AS ({{_timed_accidents}})
SELECT b.id, count(*) AS predecessors, first(a.id ORDER BY a.moment DESC, a.id) AS primary_id,
       min(b.moment - a.moment)::INTEGER AS seconds_after
FROM timed AS a JOIN timed AS b
  ON a.uf = b.uf AND a.br = b.br AND a.moment BETWEEN b.moment - 3600 AND b.moment - 1 AND abs(a.km - b.km) <= 2
GROUP BY b.id
