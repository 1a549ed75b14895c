SELECT date_trunc('hour', start_time) AS hour_start, level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, coalesce(sum(length), 0) AS total_length
FROM plays
WHERE ts IS NOT NULL
GROUP BY ALL
