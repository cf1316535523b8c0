SELECT id AS source_id,
       (SELECT coalesce(max(sk_acidente), 0) FROM fato_acidente) + row_number() OVER (ORDER BY id) AS sk_acidente,
       data_inversa AS data_completa, uf, municipio, br, km, ({{_stored_location}}) AS stored_sk_localizacao,
       nullif(nullif(causa_acidente, ''), 'nan') AS causa_acidente,
       nullif(nullif(tipo_acidente, ''), 'nan') AS tipo_acidente,
       {{_condition_members}}, pessoas, mortos, feridos_graves, feridos_leves, ilesos, veiculos, horario
FROM ({{_pending_accidents}}) AS a
