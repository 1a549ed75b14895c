SELECT file_date, count(*) AS row_count, count(*) FILTER (delivery > 1) AS redelivered,
       count(*) FILTER (delay > 0) AS late, max(delay)::INT AS max_delay_days,
       count(*) FILTER (ts IS NULL) AS undated
FROM (
    SELECT *, file_date - epoch_ms(ts)::DATE AS delay,
           row_number() OVER (
               PARTITION BY artist, auth, first_name, gender, item_in_session, last_name, length,
                   level, location, method, page, registration, session_id, song, status, ts,
                   user_agent, user_id
               ORDER BY file_date, record_no
           ) AS delivery
    FROM activity_log
)
GROUP BY file_date
