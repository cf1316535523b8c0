WITH summary AS ({{refresh_cause_year_summary}})
SELECT asked_ano,
       (row_number() OVER (PARTITION BY asked_ano ORDER BY total_acidentes DESC, ano, causa_acidente))::INTEGER AS row_no,
       summary.*
FROM summary JOIN (SELECT 0 AS asked_ano UNION SELECT ano FROM summary) ON asked_ano IN (0, ano)
QUALIFY row_no <= 10
