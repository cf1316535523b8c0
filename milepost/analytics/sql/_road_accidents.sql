SELECT *, year(data_inversa)::INTEGER AS ano, {{_km_start}}
FROM acidentes
WHERE uf IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL
