-- The dated ones of records(origin, fields), cleaned.
SELECT origin,
       max(as_text) FILTER (name = 'id') AS accident_no,
       max(as_date) FILTER (name = 'data_inversa') AS data_inversa,
       max(as_text) FILTER (name = 'dia_semana') AS dia_semana,
       max(as_time) FILTER (name = 'horario') AS horario,
       max(as_state) FILTER (name = 'uf') AS uf,
       max(as_text) FILTER (name = 'br') AS br,
       max(as_km) FILTER (name = 'km') AS km,
       max(as_text) FILTER (name = 'municipio') AS municipio,
       max(as_text) FILTER (name = 'causa_acidente') AS causa_acidente,
       max(as_text) FILTER (name = 'tipo_acidente') AS tipo_acidente,
       max(as_text) FILTER (name = 'classificacao_acidente') AS classificacao_acidente,
       max(as_text) FILTER (name = 'fase_dia') AS fase_dia,
       max(as_text) FILTER (name = 'sentido_via') AS sentido_via,
       max(as_text) FILTER (name = 'condicao_metereologica') AS condicao_metereologica,
       max(as_text) FILTER (name = 'tipo_pista') AS tipo_pista,
       max(as_text) FILTER (name = 'tracado_via') AS tracado_via,
       max(as_text) FILTER (name = 'uso_solo') AS uso_solo,
       coalesce(max(as_count) FILTER (name = 'pessoas'), 0) AS pessoas,
       coalesce(max(as_count) FILTER (name = 'mortos'), 0) AS mortos,
       coalesce(max(as_count) FILTER (name = 'feridos_graves'), 0) AS feridos_graves,
       coalesce(max(as_count) FILTER (name = 'feridos_leves'), 0) AS feridos_leves,
       coalesce(max(as_count) FILTER (name = 'ilesos'), 0) AS ilesos,
       coalesce(max(as_count) FILTER (name = 'ignorados'), 0) AS ignorados,
       coalesce(max(as_count) FILTER (name = 'feridos'), 0) AS feridos,
       coalesce(max(as_count) FILTER (name = 'veiculos'), 0) AS veiculos,
       max(as_degrees) FILTER (name = 'latitude') AS latitude,
       max(as_degrees) FILTER (name = 'longitude') AS longitude,
       max(as_text) FILTER (name = 'regional') AS regional,
       max(as_text) FILTER (name = 'delegacia') AS delegacia,
       max(as_text) FILTER (name = 'uop') AS uop
FROM ({{_field_readings}})
GROUP BY origin
HAVING data_inversa IS NOT NULL
