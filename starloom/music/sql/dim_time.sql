SELECT DISTINCT date_trunc('second', start_time) AS start_time, hour(start_time)::INT AS hour,
       day(start_time)::INT AS day, week(start_time)::INT AS week, month(start_time)::INT AS month,
       year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
FROM plays
WHERE ts IS NOT NULL
