WITH cells AS (
    SELECT generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS value
    FROM (SELECT list_value(*COLUMNS(*)) AS fields FROM price_paid)
)
SELECT column_no,
       regexp_replace(lower(regexp_replace(data_item, '^\s+|\s+$', '', 'g')), '[ /]', '_', 'g')
           AS column_name,
       count(cells.column_no) AS row_count, count(cells.column_no) - count(value) AS missing_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       max(length(value))::INT AS max_length
FROM price_paid_headers LEFT JOIN cells USING (column_no)
WHERE column_no BETWEEN 1 AND 16
GROUP BY ALL
