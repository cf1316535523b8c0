SELECT uf, municipio, br, km, sk_localizacao AS stored_key, sk_localizacao, regional, delegacia, uop, latitude, longitude
FROM dim_localizacao
UNION ALL
SELECT uf, municipio, br, km, NULL,
       (SELECT coalesce(max(sk_localizacao), 0) FROM dim_localizacao)
           + row_number() OVER (ORDER BY uf, municipio NULLS FIRST, br NULLS FIRST, km NULLS FIRST),
       regional, delegacia, uop, latitude, longitude
FROM acidentes AS a
WHERE id IN (SELECT min(id) FROM acidentes WHERE uf IS NOT NULL GROUP BY uf, municipio, br, km)
  AND ({{_stored_location}}) IS NULL
