WITH known AS (
    SELECT uf, br, {{_km_start}}, count(*) AS known_fatal
    FROM fato_acidente JOIN dim_localizacao USING (sk_localizacao)
    WHERE mortos > 0
    GROUP BY ALL
)
SELECT message_id, record_no, data_inversa, uf, br, km_start, mortos, feridos_graves, known_fatal
FROM (SELECT *, {{_km_start}} FROM ({{transform_queue_to_silver}})) JOIN known USING (uf, br, km_start)
WHERE known_fatal >= 2 AND (mortos > 0 OR feridos_graves > 0)
