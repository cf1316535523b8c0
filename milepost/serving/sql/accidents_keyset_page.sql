WITH paged AS (
    SELECT *, ((row_number() OVER (ORDER BY sk_acidente) + 49) // 50)::INTEGER AS page_no
    FROM ({{accident_detail_export}})
    WHERE uf = 'SP' AND sk_acidente > 0
)
SELECT *,
       CASE WHEN count(*) OVER page = 50 THEN to_base64(encode((max(sk_acidente) OVER page)::VARCHAR)) END AS next_cursor
FROM paged
WHERE page_no <= 2
WINDOW page AS (PARTITION BY page_no)
