-- DuckDB has no decomposition. strip_accents equals it, with the marks removed, for Latin letters.
WITH spellings AS (
    SELECT column_name, spelling, count(*) AS accidents
    FROM (UNPIVOT acidentes ON municipio, causa_acidente, tipo_acidente INTO NAME column_name VALUE spelling)
    GROUP BY ALL
), folded AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(spelling)), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS folded
    FROM spellings
)
SELECT column_name, spelling, accidents,
       first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY accidents DESC, spelling) AS preferred
FROM folded
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
