WITH stored(dimension, sk, member, category) AS (
    SELECT 'dim_causa', * FROM dim_causa UNION ALL SELECT 'dim_tipo_acidente', * FROM dim_tipo_acidente
), used(dimension, member) AS (
    SELECT 'dim_causa', causa_acidente FROM acidentes UNION SELECT 'dim_tipo_acidente', tipo_acidente FROM acidentes
)
SELECT dimension, member, sk, sk AS stored_key, category FROM stored
UNION ALL
SELECT dimension, member,
       (SELECT coalesce(max(sk), 0) FROM stored WHERE stored.dimension = added.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY member),
       NULL, NULL
FROM (SELECT * FROM used WHERE member NOT IN ('', 'nan') EXCEPT SELECT dimension, member FROM stored) AS added
