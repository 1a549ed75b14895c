SELECT grouping(level, weekday, hour)::INT AS rolled_up, level, weekday, hour, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, coalesce(sum(length), 0) AS total_length
FROM (
    SELECT *, dayofweek(start_time)::INT + 1 AS weekday, hour(start_time)::INT AS hour
    FROM plays WHERE ts IS NOT NULL
)
GROUP BY CUBE (level, weekday, hour)
HAVING count(*) > 0
