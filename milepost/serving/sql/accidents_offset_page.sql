SELECT *, count(*) OVER () // 2 AS page_offset
FROM ({{accident_detail_export}})
QUALIFY row_number() OVER (ORDER BY sk_acidente) - page_offset BETWEEN 1 AND 50
