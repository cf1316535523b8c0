SELECT message_id,
       CASE WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN json_type(body) <> 'ARRAY' OR NOT list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN 'not_records'
       END AS error_type,
       deliveries, published_at, body
FROM (SELECT message_id, published_at, body, count(*) AS deliveries FROM queue_messages GROUP BY ALL)
