WITH facts AS (
    SELECT causa_acidente, tipo_acidente FROM fato_acidente JOIN dim_causa USING (sk_causa) JOIN dim_tipo_acidente USING (sk_tipo)
), cells AS (
    SELECT causa_acidente, tipo_acidente, coalesce(together, 0) AS observed,
           of_cause::DOUBLE * of_type / (SELECT count(*) FROM facts) AS expected
    FROM (SELECT causa_acidente, count(*) AS of_cause FROM facts GROUP BY ALL)
    JOIN (SELECT tipo_acidente, count(*) AS of_type FROM facts GROUP BY ALL) ON true
    LEFT JOIN (SELECT *, count(*) AS together FROM facts GROUP BY ALL) USING (causa_acidente, tipo_acidente)
)
SELECT *, observed / expected AS lift, (observed - expected) / sqrt(expected) AS residual FROM cells
