WITH keys(table_name, key_kind, uses) AS (
    SELECT 'acidentes_raw', 'primary', count(*) FROM acidentes_raw GROUP BY id
    UNION ALL SELECT 'acidentes', 'primary', count(*) FROM acidentes GROUP BY id
    UNION ALL SELECT 'fato_acidente', 'primary', count(*) FROM fato_acidente GROUP BY sk_acidente
    UNION ALL SELECT 'dim_tempo', 'primary', count(*) FROM dim_tempo GROUP BY sk_tempo
    UNION ALL SELECT 'dim_localizacao', 'primary', count(*) FROM dim_localizacao GROUP BY sk_localizacao
    UNION ALL SELECT 'dim_causa', 'primary', count(*) FROM dim_causa GROUP BY sk_causa
    UNION ALL SELECT 'dim_tipo_acidente', 'primary', count(*) FROM dim_tipo_acidente GROUP BY sk_tipo
    UNION ALL SELECT 'dim_condicao', 'primary', count(*) FROM dim_condicao GROUP BY sk_condicao
    UNION ALL SELECT 'fato_acidente', 'natural', count(source_id) FROM fato_acidente GROUP BY source_id
    UNION ALL SELECT 'dim_tempo', 'natural', count(*) FROM dim_tempo GROUP BY data_completa
    UNION ALL SELECT 'dim_localizacao', 'natural', count(*) FROM dim_localizacao GROUP BY uf, municipio, br, km
    UNION ALL SELECT 'dim_causa', 'natural', count(*) FROM dim_causa GROUP BY causa_acidente
    UNION ALL SELECT 'dim_tipo_acidente', 'natural', count(*) FROM dim_tipo_acidente GROUP BY tipo_acidente
    UNION ALL SELECT 'dim_condicao', 'natural', count(*) FROM dim_condicao
              GROUP BY fase_dia, condicao_metereologica, tipo_pista, tracado_via, uso_solo, sentido_via
    -- Empty tables are reported too.
    UNION ALL SELECT unnest(['acidentes_raw', 'acidentes']), 'primary', 0
    UNION ALL SELECT name, unnest(['primary', 'natural']), 0
              FROM unnest(['fato_acidente', 'dim_tempo', 'dim_localizacao', 'dim_causa', 'dim_tipo_acidente',
                           'dim_condicao']) AS star(name)
)
SELECT table_name, key_kind, sum(uses)::BIGINT AS checked_rows, count(*) FILTER (uses > 1) AS repeated_keys,
       sum(greatest(uses - 1, 0))::BIGINT AS surplus_rows, max(uses) <= 1 AS passed
FROM keys
GROUP BY table_name, key_kind
