SELECT listens.user_id, listens.artist, listens.song, listens.first_name, listens.last_name,
       nullif(gender, '') AS gender, nullif(level, '') AS level, nullif(location, '') AS location,
       listens.session_id, listens.item_in_session, listens.length
FROM listens JOIN event_export USING (file_date, record_no)
WHERE listens.user_id IS NOT NULL AND listens.song IS NOT NULL AND listens.session_id IS NOT NULL
  AND listens.item_in_session IS NOT NULL AND listens.length IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listens.user_id, listens.artist, listens.song
    ORDER BY file_date DESC, record_no DESC) = 1
