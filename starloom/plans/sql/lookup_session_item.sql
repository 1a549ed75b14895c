SELECT artist, song, length
FROM listens
WHERE session_id = 338 AND item_in_session = 4 AND length IS NOT NULL
ORDER BY file_date DESC, record_no DESC
LIMIT 1
