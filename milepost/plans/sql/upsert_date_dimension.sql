SELECT data_completa, sk_tempo, sk_tempo AS stored_key, * EXCLUDE (data_completa, sk_tempo),
       data_completa IN (SELECT data_inversa FROM acidentes) AS in_load
FROM dim_tempo
UNION ALL
SELECT day, (SELECT coalesce(max(sk_tempo), 0) FROM dim_tempo) + row_number() OVER (ORDER BY day), NULL,
       year(day)::INTEGER, quarter(day)::INTEGER, month(day)::INTEGER, monthname(day), weekofyear(day)::INTEGER,
       dayofmonth(day)::INTEGER, (isodow(day) - 1)::INTEGER, dayname(day), isodow(day) >= 6, true
FROM (SELECT data_inversa AS day FROM acidentes EXCEPT SELECT data_completa FROM dim_tempo)
