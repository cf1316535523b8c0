WITH listed AS (
    SELECT sk_acidente, (row_number() OVER (ORDER BY sk_acidente) + 499) // 500 AS page_no
    FROM ({{accident_detail_export}})
    WHERE sk_acidente > 0
), pages AS (
    SELECT page_no, coalesce(list(sk_acidente ORDER BY sk_acidente) FILTER (sk_acidente IS NOT NULL), []) AS item_keys
    FROM (SELECT unnest(generate_series(1, count(*) // 500 + 1)) AS page_no FROM listed)
    LEFT JOIN listed USING (page_no)
    GROUP BY page_no
)
SELECT page_no, len(item_keys)::INTEGER AS item_count, item_keys,
       to_base64(encode(item_keys[500]::VARCHAR)) AS next_cursor
FROM pages
