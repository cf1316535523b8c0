SELECT data_inversa, uf, count(*) AS total_acidentes, sum(mortos)::BIGINT AS total_mortos,
       sum(feridos_graves)::BIGINT AS total_feridos_graves, sum(feridos_leves)::BIGINT AS total_feridos_leves,
       sum(veiculos)::BIGINT AS total_veiculos, max(published_at) AS last_published_at
FROM ({{transform_queue_to_silver}})
JOIN (SELECT DISTINCT message_id, published_at FROM queue_messages) USING (message_id)
WHERE uf IS NOT NULL
GROUP BY data_inversa, uf
