WITH changes AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, record_no)
               AS starts
    FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, record_no)::INT AS period_no
    FROM changes
)
SELECT user_id, period_no, level, min(start_time) AS valid_from,
       lead(min(start_time)) OVER (PARTITION BY user_id ORDER BY period_no) AS valid_to,
       count(*) AS plays
FROM numbered
GROUP BY user_id, period_no, level
