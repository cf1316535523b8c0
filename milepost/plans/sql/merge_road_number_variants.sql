WITH locations AS (SELECT * REPLACE (regexp_replace(br, '^(\d+)\.0+$', '\1') AS br) FROM dim_localizacao)
SELECT * FROM ({{_location_merges}})
