WITH known AS (
    SELECT *, start_time::DATE AS day FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
runs AS (
    SELECT user_id, day, day - dense_rank() OVER (PARTITION BY user_id ORDER BY day)::INT AS run
    FROM known
),
streaks AS (
    SELECT user_id, max(length)::INT AS longest_streak
    FROM (SELECT user_id, count(DISTINCT day) AS length FROM runs GROUP BY user_id, run)
    GROUP BY user_id
),
favourites AS (
    SELECT user_id, artist AS top_artist FROM known WHERE artist IS NOT NULL
    GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
)
SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
       count(DISTINCT (artist, song)) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS songs,
       min(start_time) AS first_play, max(start_time) AS last_play,
       count(DISTINCT day)::INT AS active_days, longest_streak, top_artist
FROM known JOIN streaks USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY user_id, longest_streak, top_artist
