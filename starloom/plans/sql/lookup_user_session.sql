SELECT item_in_session, dense_rank() OVER (ORDER BY item_in_session)::INT AS list_position,
       artist, song, first_name, last_name
FROM listens
WHERE user_id = 10 AND session_id = 182 AND item_in_session IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_in_session ORDER BY file_date DESC, record_no DESC) = 1
ORDER BY item_in_session
