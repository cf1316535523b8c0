SELECT ano, uf, count(*) AS total_acidentes, sum(mortos)::BIGINT AS total_mortos, count(DISTINCT data_inversa) AS dates,
       count(DISTINCT (municipio, br, km)) AS locations,
       count(DISTINCT causa_acidente) FILTER (causa_acidente NOT IN ('', 'nan')) AS causes,
       count(DISTINCT tipo_acidente) FILTER (tipo_acidente NOT IN ('', 'nan')) AS types,
       count(DISTINCT (fase_dia, condicao_metereologica, tipo_pista, tracado_via, uso_solo, sentido_via)) AS conditions
FROM (SELECT year(data_inversa)::INTEGER AS ano, data_inversa, uf, municipio, br, km, causa_acidente, tipo_acidente,
             mortos, {{_condition_members}}
      FROM acidentes
      WHERE uf IS NOT NULL)
GROUP BY ano, uf
