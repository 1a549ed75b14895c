WITH weekly AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, artist, song,
           count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM plays
    WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
),
chart AS (
    SELECT week_start,
           row_number() OVER (
               PARTITION BY week_start ORDER BY listeners DESC, plays DESC, artist, song
           )::INT AS chart_position,
           artist, song, listeners, plays
    FROM weekly
    QUALIFY chart_position <= 40
)
SELECT chart.*, earlier.chart_position AS previous_position
FROM chart
LEFT JOIN chart AS earlier
    ON earlier.week_start = chart.week_start - 7
    AND earlier.artist = chart.artist AND earlier.song = chart.song
