WITH days AS (
    SELECT depth, CASE WHEN depth >= 1 THEN coalesce(regional, 'Ignorado') END AS regional,
           CASE WHEN depth >= 2 THEN coalesce(delegacia, 'Ignorado') END AS delegacia,
           CASE WHEN depth >= 3 THEN coalesce(uop, 'Ignorado') END AS uop,
           data_inversa, count(*) AS on_day, sum(mortos) AS mortos
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM acidentes)
    GROUP BY ALL
)
SELECT depth, regional, delegacia, uop, sum(on_day)::BIGINT AS accidents, sum(mortos)::BIGINT AS total_mortos,
       count(*) AS active_days, first(data_inversa ORDER BY on_day DESC, data_inversa) AS peak_day,
       max(on_day) AS peak_accidents
FROM days
GROUP BY ALL
