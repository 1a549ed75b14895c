SELECT plays.record_no, start_time, user_id, level, song_id, artist_id, session_id, location,
       user_agent
FROM plays
LEFT JOIN song_catalog
    ON song = title AND artist = artist_name AND length = duration AND song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plays.record_no ORDER BY song_id, artist_id NULLS LAST) = 1
