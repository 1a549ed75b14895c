WITH source_values AS (
    SELECT 'price_paid' AS table_name, * FROM (UNPIVOT price_paid ON COLUMNS(*))
    UNION ALL SELECT 'postcode_grid', * FROM (UNPIVOT postcode_grid ON COLUMNS(*))
    UNION ALL SELECT 'activity_log', name, value
    FROM (UNPIVOT activity_log ON user_id, song, user_agent)
    UNION ALL SELECT 'song_catalog', name, value FROM (UNPIVOT song_catalog ON title, artist_name)
)
SELECT table_name, name AS column_name, count(*) FILTER (value <> '') AS values_checked,
       count(*) FILTER (value <> '' AND CASE rule
           WHEN 'id' THEN length(regexp_replace(value, '[{}]', '', 'g')) > 36
           WHEN 'postcode' THEN length(regexp_replace(value, '\s', '', 'g')) > 7
           WHEN 'text' THEN length(value) > 256
           WHEN 'date'
               THEN try_cast(regexp_extract(value, '^\s*(\d{4}-\d\d-\d\d)', 1) AS DATE) IS NULL
           WHEN 'int' THEN try_cast(regexp_extract(value, '^\s*([+-]?\d+)\s*$', 1) AS INT) IS NULL
           ELSE try_cast(regexp_extract(value, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) IS NULL
       END) AS violations,
       violations = 0 AS passed
FROM (VALUES
    ('price_paid', 'transaction_unique_identifier', 'id'), ('price_paid', 'postcode', 'postcode'),
    ('price_paid', 'price', 'int'), ('price_paid', 'date_of_transfer', 'date'),
    ('postcode_grid', 'eastings', 'int'), ('postcode_grid', 'northings', 'int'),
    ('activity_log', 'user_id', 'bigint'), ('activity_log', 'song', 'text'),
    ('activity_log', 'user_agent', 'text'), ('song_catalog', 'title', 'text'),
    ('song_catalog', 'artist_name', 'text')
) AS rules (table_name, name, rule)
LEFT JOIN source_values USING (table_name, name)
GROUP BY table_name, name
