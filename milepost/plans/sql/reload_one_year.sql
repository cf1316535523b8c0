WITH of_year AS (
    SELECT * FROM acidentes WHERE year(data_inversa) = 2021
), facts AS (
    SELECT data_completa, mortos, true AS was_there,
           ano IS DISTINCT FROM 2021 AND NOT EXISTS (SELECT 1 FROM of_year WHERE id = source_id) AS is_there
    FROM fato_acidente LEFT JOIN dim_tempo USING (sk_tempo)
    UNION ALL
    SELECT data_inversa, mortos, false, true FROM of_year WHERE uf IS NOT NULL
)
SELECT data_completa, count(*) FILTER (was_there) AS facts_before, count(*) FILTER (is_there) AS facts_after,
       coalesce(sum(mortos) FILTER (was_there), 0)::BIGINT AS mortos_before,
       coalesce(sum(mortos) FILTER (is_there), 0)::BIGINT AS mortos_after
FROM facts
GROUP BY data_completa
