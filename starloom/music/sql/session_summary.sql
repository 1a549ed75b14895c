SELECT session_id,
       first(user_id ORDER BY item_in_session) FILTER (user_id IS NOT NULL) AS user_id,
       count(*) AS item_count, count(*) FILTER (page = 'NextSong') AS plays,
       min(start_time) AS started, max(start_time) AS ended,
       first(page ORDER BY item_in_session) AS first_page,
       last(page ORDER BY item_in_session) AS last_page,
       greatest(max(item_in_session)::BIGINT + 1, 0) - count(*) FILTER (item_in_session >= 0)
           AS missing_items
FROM (
    SELECT * FROM log_events WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY session_id, item_in_session)
)
GROUP BY session_id
