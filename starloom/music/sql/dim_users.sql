SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays WHERE user_id IS NOT NULL
