SELECT user_id, first_name, last_name, gender, level, start_time AS last_play
FROM plays
WHERE user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, record_no DESC) = 1
