WITH period AS (
    SELECT min(data_inversa) AS first_day, max(data_inversa) AS last_day FROM acidentes
), towns AS (
    SELECT uf, municipio, coalesce(list(DISTINCT data_inversa) FILTER (mortos > 0), []) AS fatal
    FROM acidentes
    WHERE uf IS NOT NULL AND municipio IS NOT NULL
    GROUP BY uf, municipio
), spells AS (
    SELECT uf, municipio, list_sort(fatal || [first_day - 1, last_day + 1]) AS limits,
           [(limits[place + 1] - limits[place] - 1)::INTEGER FOR place IN range(1, len(limits))] AS days
    FROM towns, period
)
SELECT uf, municipio, (len(days) - 1)::INTEGER AS fatal_days, list_max(days) AS longest_days,
       CASE WHEN longest_days > 0 THEN limits[list_position(days, longest_days)] + 1 END AS longest_from,
       days[-1] AS current_days
FROM spells
