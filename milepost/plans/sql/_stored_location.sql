-- The lowest stored key of accident a's location.
SELECT min(sk_localizacao)
FROM dim_localizacao AS l
WHERE l.uf = a.uf AND l.municipio IS NOT DISTINCT FROM a.municipio
  AND l.br IS NOT DISTINCT FROM a.br AND l.km IS NOT DISTINCT FROM a.km
