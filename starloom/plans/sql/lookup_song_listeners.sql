SELECT user_id, first_name, last_name
FROM listens
WHERE song = 'Ombrel Quoy' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_date DESC, record_no DESC) = 1
