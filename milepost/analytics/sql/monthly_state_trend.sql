WITH facts AS (
    SELECT uf, date_trunc('month', data_completa)::DATE AS month_start, mortos FROM ({{accident_detail_export}})
), calendar AS (
    SELECT uf, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM facts
    GROUP BY uf
), months AS (
    SELECT uf, month_start, count(mortos) AS accidents, coalesce(sum(mortos), 0)::BIGINT AS total_mortos
    FROM calendar LEFT JOIN facts USING (uf, month_start)
    GROUP BY ALL
)
SELECT *, lag(accidents, 12) OVER (PARTITION BY uf ORDER BY month_start) AS accidents_year_before,
       (accidents - accidents_year_before) / nullif(accidents_year_before, 0) AS yearly_change,
       (sum(total_mortos) OVER (PARTITION BY uf ORDER BY month_start ROWS 11 PRECEDING))::BIGINT AS mortos_12_months
FROM months
