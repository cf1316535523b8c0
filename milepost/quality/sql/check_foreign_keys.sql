WITH links(column_name, sk_acidente, key, found) AS (
    SELECT 'sk_tempo', sk_acidente, sk_tempo, sk_tempo IN (SELECT sk_tempo FROM dim_tempo) FROM fato_acidente
    UNION ALL
    SELECT 'sk_localizacao', sk_acidente, sk_localizacao, sk_localizacao IN (SELECT sk_localizacao FROM dim_localizacao)
    FROM fato_acidente
    UNION ALL
    SELECT 'sk_causa', sk_acidente, sk_causa, sk_causa IN (SELECT sk_causa FROM dim_causa) FROM fato_acidente
    UNION ALL
    SELECT 'sk_tipo', sk_acidente, sk_tipo, sk_tipo IN (SELECT sk_tipo FROM dim_tipo_acidente) FROM fato_acidente
    UNION ALL
    SELECT 'sk_condicao', sk_acidente, sk_condicao, sk_condicao IN (SELECT sk_condicao FROM dim_condicao)
    FROM fato_acidente
    UNION ALL
    SELECT 'source_id', sk_acidente, source_id, source_id IN (SELECT id FROM acidentes) FROM fato_acidente
), judged AS (
    SELECT *, key IS NOT NULL AND NOT found AS orphan
    FROM unnest(['sk_tempo', 'sk_localizacao', 'sk_causa', 'sk_tipo', 'sk_condicao', 'source_id']) AS checked(column_name)
    LEFT JOIN links USING (column_name)
)
SELECT column_name, count(sk_acidente) - count(key) AS null_rows, count(*) FILTER (orphan) AS orphan_rows,
       count(DISTINCT key) FILTER (orphan) AS orphan_keys, min(sk_acidente) FILTER (orphan) AS first_orphan,
       NOT bool_or(orphan) AS passed
FROM judged
GROUP BY column_name
