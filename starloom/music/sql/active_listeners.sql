WITH days AS (
    SELECT DISTINCT user_id, start_time::DATE AS day FROM plays
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT play_date,
       count(DISTINCT user_id) FILTER (day = play_date) AS listeners_1d,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d
FROM (SELECT DISTINCT day AS play_date FROM days)
JOIN days ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
