SELECT DISTINCT start_time, user_id, session_id, item_in_session, artist, song, level
FROM plays
WHERE ts IS NOT NULL
