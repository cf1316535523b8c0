WITH features AS (
    SELECT DISTINCT id, year(data_inversa)::INTEGER AS ano, mortos > 0 AS fatal,
           regexp_replace(unnest(string_split(tracado_via, ';')), {{_white_space}}, '', 'g') AS feature
    FROM acidentes
), taken AS (
    SELECT * FROM features WHERE feature NOT IN ('', 'Ignorado')
), years AS (
    SELECT ano, count(DISTINCT id) AS in_year, count(DISTINCT id) FILTER (fatal) AS fatal_in_year FROM taken GROUP BY ano
)
SELECT ano, feature, count(*) AS accidents, count(*) FILTER (fatal) AS fatal_accidents,
       (fatal_accidents / accidents) / (nullif(fatal_in_year - fatal_accidents, 0) / (in_year - accidents)) AS relative_risk
FROM taken JOIN years USING (ano)
GROUP BY ano, feature, in_year, fatal_in_year
