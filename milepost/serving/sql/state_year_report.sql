SELECT asked_ano, (row_number() OVER (PARTITION BY asked_ano ORDER BY ano, total_acidentes DESC, uf))::INTEGER AS row_no,
       summary.*
FROM ({{refresh_state_year_summary}}) AS summary JOIN (VALUES (0), (2021)) AS asked(asked_ano) ON asked_ano IN (0, ano)
