WITH requests AS (
    SELECT request_id, coalesce(page_limit, 50) AS page_limit, uf, NULL::BIGINT AS after_key,
           coalesce(page_offset, 0) AS skipped,
           CASE WHEN page_limit NOT BETWEEN 1 AND 500 OR page_offset < 0 OR length(uf) <> 2 THEN 422 ELSE 200 END AS status
    FROM api_requests
    WHERE endpoint = '/acidentes_offset'
)
SELECT * EXCLUDE (next_cursor) FROM ({{_page_summaries}})
