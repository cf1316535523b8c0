-- Accidents that have a road and a valid time, with their moment in seconds.
SELECT *, epoch(data_inversa + TRY_CAST(horario AS TIME))::BIGINT AS moment
FROM acidentes
WHERE uf IS NOT NULL AND br IS NOT NULL AND regexp_full_match(horario, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
