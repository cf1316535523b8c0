-- A member is written as a list of texts, in which null equals null.
WITH members AS (
    SELECT 'sk_tempo' AS column_name, sk_tempo AS member_key, [data_completa::VARCHAR] AS member FROM dim_tempo
    UNION ALL SELECT 'sk_localizacao', sk_localizacao, [uf, municipio, br, km::VARCHAR] FROM dim_localizacao
    UNION ALL SELECT 'sk_causa', sk_causa, [causa_acidente] FROM dim_causa
    UNION ALL SELECT 'sk_tipo', sk_tipo, [tipo_acidente] FROM dim_tipo_acidente
    UNION ALL SELECT 'sk_condicao', sk_condicao,
        [fase_dia, condicao_metereologica, tipo_pista, tracado_via, uso_solo, sentido_via] FROM dim_condicao
), sources AS (
    SELECT id, data_inversa, uf, municipio, br, km, causa_acidente, tipo_acidente, {{_condition_members}} FROM acidentes
), pointers AS (
    SELECT sk_acidente, id IS NOT NULL AS has_source,
           unnest(['sk_tempo', 'sk_localizacao', 'sk_causa', 'sk_tipo', 'sk_condicao']) AS column_name,
           unnest([sk_tempo, sk_localizacao, sk_causa, sk_tipo, sk_condicao]) AS old_key,
           unnest([
               if(id IS NOT NULL, [data_inversa::VARCHAR], NULL),
               if(uf IS NOT NULL, [uf, municipio, br, km::VARCHAR], NULL),
               if(causa_acidente NOT IN ('', 'nan'), [causa_acidente], NULL),
               if(tipo_acidente NOT IN ('', 'nan'), [tipo_acidente], NULL),
               if(id IS NOT NULL, [fase_dia, condicao_metereologica, tipo_pista, tracado_via, uso_solo, sentido_via], NULL)
           ]) AS wanted
    FROM fato_acidente LEFT JOIN sources ON id = source_id
)
SELECT sk_acidente, column_name, old_key,
       CASE WHEN wanted IS NULL THEN 'cleared' WHEN stored_key IS NULL THEN 'member_added' ELSE 'relinked' END AS action,
       stored_key
FROM pointers
LEFT JOIN (SELECT column_name, member_key AS old_key, member AS reached FROM members) USING (column_name, old_key)
LEFT JOIN (SELECT column_name, member AS wanted, min(member_key) AS stored_key FROM members GROUP BY ALL) USING (column_name, wanted)
WHERE (old_key IS NOT NULL AND reached IS NULL) OR (has_source AND reached IS DISTINCT FROM wanted)
