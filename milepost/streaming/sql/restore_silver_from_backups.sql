SELECT year(data_inversa)::INTEGER AS ano, uf, count(*) AS restored_rows, count(*) AS distinct_ids,
       count(*) AS identical_rows, sum(mortos)::BIGINT AS total_mortos
FROM ({{transform_queue_to_silver}})
GROUP BY ALL
