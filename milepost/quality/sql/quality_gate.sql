SELECT 'fact_without_date' AS check_name, count(*) AS observed, count(*) = 0 AS passed
FROM fato_acidente WHERE sk_tempo IS NULL
UNION ALL SELECT 'silver_not_empty', count(*), count(*) > 0 FROM acidentes
UNION ALL SELECT 'negative_deaths', count(*), count(*) = 0 FROM fato_acidente WHERE mortos < 0
