WITH compared AS (
    SELECT coalesce(a.id, f.source_id) AS source_id, a.id, a.uf, count(sk_acidente) AS fact_rows,
           count(sk_acidente) FILTER (
               a.id IS NOT NULL
               AND (a.pessoas <> f.pessoas OR a.mortos <> f.mortos OR a.feridos_graves <> f.feridos_graves
                    OR a.feridos_leves <> f.feridos_leves OR a.ilesos <> f.ilesos OR a.veiculos <> f.veiculos
                    OR a.horario IS DISTINCT FROM f.horario)) AS differing_facts
    FROM acidentes AS a FULL JOIN (SELECT * FROM fato_acidente WHERE source_id IS NOT NULL) AS f ON a.id = f.source_id
    GROUP BY ALL
)
SELECT source_id,
       CASE WHEN id IS NULL THEN 'no_source'
            WHEN fact_rows = 0 AND uf IS NULL THEN 'no_state'
            WHEN fact_rows = 0 THEN 'pending'
            WHEN fact_rows > 1 THEN 'repeated'
            ELSE 'differs' END AS status,
       fact_rows, differing_facts
FROM compared
WHERE id IS NULL OR fact_rows <> 1 OR differing_facts > 0
