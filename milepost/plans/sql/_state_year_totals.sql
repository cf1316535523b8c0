-- The yearly summary of accidents(ano, uf and the measures).
SELECT ano::INTEGER AS ano, uf, count(*) AS total_acidentes, sum(mortos)::BIGINT AS total_mortos,
       sum(feridos_graves)::BIGINT AS total_feridos_graves, sum(feridos_leves)::BIGINT AS total_feridos_leves,
       sum(veiculos)::BIGINT AS total_veiculos, {{_deaths_per_accident}} AS media_mortos_por_acidente
FROM accidents
GROUP BY ano, uf
