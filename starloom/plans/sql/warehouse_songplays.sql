-- The facts of the warehouse job without their ids, whose values are arbitrary.
SELECT date_trunc('second', epoch_ms(ts)) AS start_time,
       user_id, level, song_id, artist_id, session_id, location, user_agent
FROM parsed_events JOIN parsed_songs ON song = title AND artist = artist_name AND length = duration
WHERE parsed_events.all_fit AND parsed_songs.all_fit
  AND page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
