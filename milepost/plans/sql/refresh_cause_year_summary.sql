SELECT ano, causa_acidente, categoria_causa, count(*) AS total_acidentes, sum(mortos)::BIGINT AS total_mortos
FROM fato_acidente JOIN dim_tempo USING (sk_tempo) JOIN dim_causa USING (sk_causa)
GROUP BY ALL
