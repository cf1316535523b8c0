SELECT sk_acidente, data_completa, ano, uf, municipio, br, km, causa_acidente, tipo_acidente, classificacao,
       mortos, feridos_graves, feridos_leves, veiculos
FROM fato_acidente
JOIN dim_tempo USING (sk_tempo)
JOIN dim_localizacao USING (sk_localizacao)
LEFT JOIN dim_causa USING (sk_causa)
LEFT JOIN dim_tipo_acidente USING (sk_tipo)
