WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER claims AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER claims = 1 AS kept,
       sha256(text) AS text_sha256
FROM bare
WINDOW claims AS (PARTITION BY text ORDER BY code_points DESC, doc_id NULLS LAST)
