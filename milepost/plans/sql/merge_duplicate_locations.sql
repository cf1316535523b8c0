WITH locations AS (SELECT * FROM dim_localizacao)
SELECT * FROM ({{_location_merges}})
