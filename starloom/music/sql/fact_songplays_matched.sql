SELECT date_trunc('second', start_time) AS start_time,
       user_id, level, song_id, artist_id, session_id, location, user_agent
FROM plays JOIN song_catalog ON song = title AND artist = artist_name AND length = duration
WHERE ts IS NOT NULL AND user_id IS NOT NULL
