SELECT DISTINCT date, year, month(date)::INT AS month, day(date)::INT AS day,
       week(date)::INT AS week, dayofweek(date)::INT + 1 AS weekday
FROM added_sales
WHERE date IS NOT NULL
