coalesce(fase_dia, 'Ignorado') AS fase_dia,
coalesce(condicao_metereologica, 'Ignorado') AS condicao_metereologica,
coalesce(tipo_pista, 'Ignorado') AS tipo_pista,
coalesce(tracado_via, 'Ignorado') AS tracado_via,
coalesce(uso_solo, 'Ignorado') AS uso_solo,
coalesce(sentido_via, 'Ignorado') AS sentido_via
