WITH pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS after_pause
    FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(start_time) AS first_play, max(start_time) AS last_play, count(*) AS plays
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS spell
    FROM pauses
)
GROUP BY user_id, spell
