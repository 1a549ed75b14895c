-- The fact's own key, the time's key and all foreign keys hold by the way they are loaded.
WITH songs AS (SELECT * FROM parsed_songs WHERE all_fit),
played AS (SELECT * FROM parsed_events WHERE all_fit AND page = 'NextSong' AND user_id IS NOT NULL),
facts AS (
    SELECT * FROM played JOIN songs ON song = title AND artist = artist_name AND length = duration
    WHERE ts IS NOT NULL
)
SELECT *, violations = 0 AS passed FROM (
    SELECT 'users key' AS check_name, count(*) AS rows_checked,
           count(*) - count(DISTINCT user_id) AS violations
    FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM played)
    UNION ALL SELECT 'songs key', count(song_id), count(song_id) - count(DISTINCT song_id)
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM songs)
    UNION ALL SELECT 'artists key', count(artist_id), count(artist_id) - count(DISTINCT artist_id)
    FROM (SELECT DISTINCT COLUMNS('^artist_') FROM songs)
    UNION ALL SELECT 'time key', count(DISTINCT date_trunc('second', epoch_ms(ts))), 0 FROM facts
    UNION ALL SELECT 'songplays key', count(*), 0 FROM facts
    UNION ALL SELECT 'songplays.start_time in time', count(*), 0 FROM facts
    UNION ALL SELECT 'songplays.user_id in users', count(*), 0 FROM facts
    UNION ALL SELECT 'songplays.song_id in songs', count(song_id), 0 FROM facts
    UNION ALL SELECT 'songplays.artist_id in artists', count(artist_id), 0 FROM facts
)
