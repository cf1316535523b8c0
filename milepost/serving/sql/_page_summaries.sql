-- The answers to requests(request_id, status, page_limit, uf, after_key, skipped).
WITH items AS (
    SELECT request_id, sk_acidente, mortos
    FROM requests JOIN ({{accident_detail_export}}) AS listed
      ON (after_key IS NULL OR sk_acidente > after_key) AND (requests.uf IS NULL OR listed.uf = upper(requests.uf))
    WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sk_acidente) - skipped BETWEEN 1 AND page_limit
)
SELECT request_id, status, CASE WHEN status = 200 THEN count(sk_acidente) END::INTEGER AS item_count,
       CASE WHEN status = 200 THEN coalesce(sum(mortos), 0) END::BIGINT AS page_mortos,
       min(sk_acidente) AS first_key, max(sk_acidente) AS last_key,
       CASE WHEN count(sk_acidente) = page_limit THEN to_base64(encode(max(sk_acidente)::VARCHAR)) END AS next_cursor
FROM requests LEFT JOIN items USING (request_id)
GROUP BY request_id, status, page_limit
