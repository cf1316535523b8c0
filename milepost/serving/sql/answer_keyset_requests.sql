WITH decoded AS (
    SELECT request_id, coalesce(page_limit, 50) AS page_limit, uf, 0 AS skipped,
           CASE WHEN coalesce(page_cursor, '') = '' THEN 0
                ELSE TRY_CAST(regexp_extract(TRY(from_base64(page_cursor))::VARCHAR, '^\d{1,18}$') AS BIGINT) END AS after_key
    FROM api_requests
    WHERE endpoint = '/acidentes'
), requests AS (
    SELECT *, CASE WHEN page_limit NOT BETWEEN 1 AND 500 OR length(uf) <> 2 THEN 422
                   WHEN after_key IS NULL THEN 400 ELSE 200 END AS status
    FROM decoded
)
SELECT * FROM ({{_page_summaries}})
