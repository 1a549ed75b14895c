WITH keys AS (
    SELECT 'songplays' AS table_name, session_id || ' ' || ts // 1000 AS key FROM plays
    UNION ALL SELECT 'users', user_id::VARCHAR
    FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays)
    UNION ALL SELECT 'songs', song_id
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
    UNION ALL SELECT 'artists', artist_id
    FROM (SELECT DISTINCT COLUMNS('^artist_') FROM song_catalog)
    UNION ALL SELECT 'sale', transaction_unique_identifier FROM added_sales
    UNION ALL SELECT 'postcode', postcode_key FROM grid_entries
)
SELECT table_name, count(uses) AS rows_checked, count(uses) - count(key) AS null_keys,
       count(DISTINCT key) FILTER (uses > 1) AS repeated_keys,
       count(uses) - count(DISTINCT key) AS violations, violations = 0 AS passed
FROM (SELECT unnest(['songplays', 'users', 'songs', 'artists', 'sale', 'postcode']) AS table_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS uses FROM keys)
    USING (table_name)
GROUP BY table_name
