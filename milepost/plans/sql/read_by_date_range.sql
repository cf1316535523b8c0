WITH dated AS (
    SELECT 'acidentes' AS table_name, data_inversa AS accident_date, id AS row_key, mortos FROM acidentes
    UNION ALL
    SELECT 'fato_acidente', data_completa, sk_acidente, mortos FROM fato_acidente LEFT JOIN dim_tempo USING (sk_tempo)
), ranges AS (
    SELECT 'until' AS range_name, * FROM dated WHERE accident_date <= '2020-02-29'
    UNION ALL SELECT 'new_year', * FROM dated WHERE accident_date BETWEEN '2020-12-15' AND '2021-01-15'
    UNION ALL SELECT 'since', * FROM dated WHERE accident_date >= '2021-01-01'
    UNION ALL SELECT 'all', * FROM dated
)
SELECT range_name, table_name, accident_date, count(*) AS row_count, sum(mortos)::BIGINT AS total_mortos,
       min(row_key) AS first_key, max(row_key) AS last_key
FROM ranges
GROUP BY ALL
