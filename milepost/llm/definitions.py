"""Plain SQL, in DuckDB's dialect, for the reports whose result SQL can state. The tests compare the two."""

NEAR_DUPLICATE_REPORT = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later) AS shingle
    FROM places
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one, two.doc_id AS two, count(*) AS shingles
    FROM shingles one JOIN shingles two USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, two FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = two
    WHERE 100 * shingles >= 85 * (a.n_shingles + b.n_shingles - shingles)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, two FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

CHAT_REPORT = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), steps AS (
    SELECT *, row_number() OVER in_order - 1 AS position, lag(role, 1, '(start)') OVER in_order AS state,
        '\\|</?s>|\[REPLY\]|\[/TURN\]|\[/?(SYS|INST|TOOL|ROLE)\]' AS escaped
    FROM turns
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), judged AS (
    SELECT *,
        if(role = 'assistant', text, '') AS learned,
        length(text) + len(regexp_extract_all(text, escaped)) + CASE role
            WHEN 'system' THEN length('[SYS][/SYS]')
            WHEN 'user' THEN length('[INST][/INST]')
            WHEN 'assistant' THEN length('[REPLY]</s>')
            WHEN 'tool' THEN length('[TOOL][/TOOL]')
            ELSE length('[ROLE][/ROLE][/TURN]' || role) + len(regexp_extract_all(role, escaped))
        END AS chars,
        CASE role
            WHEN 'system' THEN state = '(start)'
            WHEN 'user' THEN state IN ('(start)', 'system', 'assistant')
            WHEN 'assistant' THEN state IN ('user', 'tool')
            WHEN 'tool' THEN state IN ('assistant', 'tool')
            ELSE false
        END AS allowed
    FROM steps
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY position)) AS turns_sha256,
    sum(length(learned))::BIGINT AS loss_chars,
    sha256(string_agg(learned, '' ORDER BY position)) AS loss_sha256,
    (length('<s>') + sum(chars))::BIGINT AS formatted_chars,
    min(position) FILTER (NOT allowed) AS first_violation,
    arg_max(role, position) = 'assistant' AS complete
FROM judged
GROUP BY conv_id
"""

URL_REPORT = """
WITH rules(action, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, coalesce(action, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""
