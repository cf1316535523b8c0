SELECT * EXCLUDE (sk_condicao), sk_condicao, sk_condicao AS stored_key FROM dim_condicao
UNION ALL
SELECT *,
       (SELECT coalesce(max(sk_condicao), 0) FROM dim_condicao)
           + row_number() OVER (ORDER BY fase_dia, condicao_metereologica, tipo_pista, tracado_via, uso_solo, sentido_via),
       NULL
FROM (SELECT {{_condition_members}} FROM acidentes EXCEPT SELECT * EXCLUDE (sk_condicao) FROM dim_condicao)
