SELECT *, row_count > 0 AS passed FROM (
    SELECT 'staging_events' AS table_name, count(*) AS row_count FROM activity_log
    WHERE date_trunc('month', file_date) = DATE '2018-10-01'
    UNION ALL SELECT 'songplays', count(*) FROM lake_songplays
    UNION ALL SELECT 'users', count(*)
    FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays)
    UNION ALL SELECT 'songs', count(*)
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
    UNION ALL SELECT 'artists', count(*)
    FROM (SELECT DISTINCT COLUMNS('^artist_') FROM song_catalog)
    UNION ALL SELECT 'time', count(DISTINCT ts) FROM plays
)
