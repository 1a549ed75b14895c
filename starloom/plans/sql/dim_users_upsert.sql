SELECT user_id,
       first(first_name ORDER BY file_date, record_no) AS first_name,
       first(last_name ORDER BY file_date, record_no) AS last_name,
       first(gender ORDER BY file_date, record_no) AS gender,
       last(level ORDER BY file_date, record_no) AS level
FROM plays
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
