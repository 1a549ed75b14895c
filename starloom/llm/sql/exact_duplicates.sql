SELECT doc_id,
       first(doc_id) OVER (equal ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM (
    SELECT *, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW equal AS (PARTITION BY text_sha256)
