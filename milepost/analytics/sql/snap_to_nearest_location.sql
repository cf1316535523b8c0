WITH adrift AS (
    SELECT id, latitude, longitude FROM acidentes WHERE (br IS NULL OR km IS NULL) AND {{_has_coordinates}}
), nearest AS (
    SELECT id, sk_localizacao, uf, br, km,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(l.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(l.latitude)) * pow(sin(radians(l.longitude - a.longitude) / 2), 2))))
               AS distance_m
    FROM adrift AS a
    JOIN (SELECT * FROM dim_localizacao WHERE br IS NOT NULL AND km IS NOT NULL AND {{_has_coordinates}}) AS l
      ON l.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, sk_localizacao) = 1 AND distance_m <= 500
)
SELECT id, sk_localizacao, uf, br, km, distance_m FROM adrift LEFT JOIN nearest USING (id)
