WITH records AS ({{_bronze_records}})
SELECT accident_no, origin.id AS bronze_id, data_inversa, uf, causa_acidente, mortos, feridos_graves,
       count(*) OVER so_far AS versions, mortos::BIGINT - first_value(mortos) OVER so_far AS mortos_change
FROM ({{_cleaned_records}})
WHERE accident_no IS NOT NULL
WINDOW so_far AS (PARTITION BY accident_no ORDER BY origin.id)
QUALIFY lead(origin.id) OVER so_far IS NULL
