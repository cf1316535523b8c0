WITH records AS ({{_bronze_records}}), versions AS (
    SELECT *, accident_no IS NULL OR origin.id = max(origin.id) OVER (PARTITION BY accident_no) AS is_latest
    FROM ({{_cleaned_records}})
)
SELECT year(data_inversa)::INTEGER AS ano, uf, count(*) AS records, count(*) FILTER (is_latest) AS accidents,
       sum(mortos)::BIGINT AS mortos_as_sent, sum(if(is_latest, mortos, 0))::BIGINT AS mortos_latest
FROM versions
GROUP BY ALL
