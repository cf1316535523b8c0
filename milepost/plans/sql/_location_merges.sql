-- The rows of locations that repeat another, with their facts.
SELECT sk_localizacao AS removed_key, kept_key, count(sk_acidente) AS facts_moved,
       coalesce(sum(mortos), 0)::BIGINT AS mortos_moved
FROM (SELECT sk_localizacao, min(sk_localizacao) OVER (PARTITION BY uf, municipio, br, km) AS kept_key
      FROM locations)
LEFT JOIN fato_acidente USING (sk_localizacao)
WHERE sk_localizacao <> kept_key
GROUP BY ALL
