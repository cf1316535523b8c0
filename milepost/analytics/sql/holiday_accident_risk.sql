WITH dated AS (
    -- Easter by the anonymous Gregorian algorithm, which is independent of the one that the job uses.
    SELECT data_inversa, year(data_inversa) AS y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS n,
           data_inversa - make_date(y, n // 31, n % 31 + 1) AS after_easter
    FROM (SELECT DISTINCT data_inversa FROM acidentes)
), calendar AS (
    SELECT data_inversa,
           CASE WHEN after_easter IN (-48, -47) THEN 'Carnaval'
                WHEN after_easter = -2 THEN 'Sexta-feira Santa'
                WHEN after_easter = 60 THEN 'Corpus Christi'
                ELSE CASE strftime(data_inversa, '%m-%d')
                    WHEN '01-01' THEN 'Ano Novo' WHEN '04-21' THEN 'Tiradentes' WHEN '05-01' THEN 'Dia do Trabalho'
                    WHEN '09-07' THEN 'Independência' WHEN '10-12' THEN 'Nossa Senhora Aparecida'
                    WHEN '11-02' THEN 'Finados' WHEN '11-15' THEN 'Proclamação da República' WHEN '12-25' THEN 'Natal'
                END
           END AS holiday
    FROM dated
), compared AS (
    SELECT feast.holiday, other.data_inversa, other.holiday IS NOT NULL AS festive,
           count(other.holiday) OVER (PARTITION BY feast.holiday) AS days,
           nullif(count(*) OVER (PARTITION BY feast.holiday) - days, 0) AS ordinary_days
    FROM calendar AS feast
    JOIN calendar AS other
      ON other.data_inversa = feast.data_inversa
      OR (abs(other.data_inversa - feast.data_inversa) IN (7, 14) AND other.holiday IS NULL)
    WHERE feast.holiday IS NOT NULL
)
SELECT uf, holiday, days,
       count(*) FILTER (festive) AS accidents,
       sum(if(festive, mortos, 0))::BIGINT AS total_mortos,
       count(*) FILTER (NOT festive) * days / ordinary_days AS usual_accidents,
       sum(if(festive, 0, mortos)) * days / ordinary_days AS usual_mortos,
       accidents / nullif(usual_accidents, 0) AS relative_risk
FROM acidentes JOIN compared USING (data_inversa)
WHERE uf IS NOT NULL
GROUP BY uf, holiday, days, ordinary_days
