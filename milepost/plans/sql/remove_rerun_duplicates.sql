WITH copies AS (
    SELECT unnest(ids) AS id, list_min(ids) AS kept_id
    FROM (SELECT * EXCLUDE (id, processed_at), list(id) AS ids FROM acidentes GROUP BY ALL)
), facts AS (
    SELECT sk_acidente, min(sk_acidente) OVER (PARTITION BY coalesce(kept_id, source_id)) AS kept_key
    FROM fato_acidente LEFT JOIN copies ON id = source_id
    WHERE source_id IS NOT NULL
)
SELECT 'acidentes' AS table_name, id AS removed_key, kept_id AS kept_key FROM copies WHERE id <> kept_id
UNION ALL
SELECT 'fato_acidente', sk_acidente, kept_key FROM facts WHERE sk_acidente <> kept_key
