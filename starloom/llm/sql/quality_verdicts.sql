WITH texts AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT *, lower(trim(regexp_replace(raw, '[\x20\x09-\x0D]+', ' ', 'g'), ' ')) AS line
    FROM (SELECT doc_id, host, md5(body) AS digest, unnest(string_split(body, chr(10))) AS raw
          FROM texts)
    WHERE line <> ''
),
template AS (
    SELECT host, line, true AS is_template
    FROM lines
    JOIN (SELECT host, count(DISTINCT digest) AS total FROM lines GROUP BY host) USING (host)
    GROUP BY host, line, total
    HAVING count(DISTINCT digest) > greatest(5, total / 100)
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT raw) AS repeated_lines,
           count(is_template) AS template_lines,
           sum(len(string_split(line, ' '))) FILTER (is_template) AS template_words
    FROM lines LEFT JOIN template USING (host, line)
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM (SELECT * FROM windows WHERE size = 5
          QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
         range(5) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated_lines, 0) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND coalesce(n_words - template_words >= greatest(10, n_words / 5), true)
           AS kept,
       coalesce(template_lines, 0) AS n_template_lines,
       coalesce(template_words, 0)::BIGINT AS n_template_words
FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
