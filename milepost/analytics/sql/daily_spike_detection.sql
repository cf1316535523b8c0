WITH days AS (
    SELECT uf, br, data_inversa, count(*) AS accidents, min(data_inversa) OVER (PARTITION BY uf, br) AS first_day
    FROM acidentes
    WHERE uf IS NOT NULL AND br IS NOT NULL
    GROUP BY uf, br, data_inversa
), judged AS (
    SELECT d.uf, d.br, d.data_inversa, d.accidents, coalesce(sum(b.accidents), 0) AS total,
           28 * coalesce(sum(b.accidents * b.accidents), 0) - total * total AS spread
    FROM days AS d
    LEFT JOIN days AS b ON b.uf = d.uf AND b.br = d.br AND b.data_inversa BETWEEN d.data_inversa - 28 AND d.data_inversa - 1
    WHERE d.data_inversa >= d.first_day + 28 AND d.accidents >= 2
    GROUP BY d.uf, d.br, d.data_inversa, d.accidents
)
SELECT uf, br, data_inversa, accidents, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_sd
FROM judged
WHERE 28 * accidents > total AND (28 * accidents - total) * (28 * accidents - total) > 9 * spread
