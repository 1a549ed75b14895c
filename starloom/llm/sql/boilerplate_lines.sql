WITH lines AS (
    SELECT *, lower(trim(regexp_replace(raw, '[\x20\x09-\x0D]+', ' ', 'g'), ' ')) AS line
    FROM (
        SELECT doc_id, source, text IS NULL AS is_null,
               unnest(list) AS raw, generate_subscripts(list, 1) AS place
        FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS list FROM documents)
    )
),
spread AS (
    SELECT line, line <> '' AND count(DISTINCT [source]) >= 10 AS removed FROM lines GROUP BY line
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
       CASE WHEN NOT is_null
            THEN coalesce(string_agg(raw, chr(10) ORDER BY place) FILTER (NOT removed), '')
       END AS text
FROM lines JOIN spread USING (line)
GROUP BY doc_id, is_null
