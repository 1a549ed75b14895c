WITH credited AS (
    SELECT min(song_id) AS song_id, user_id
    FROM plays JOIN song_catalog ON song = title AND artist = artist_name AND length = duration
    WHERE song_id IS NOT NULL
    GROUP BY plays.record_no, user_id
),
names AS (
    SELECT * FROM song_catalog QUALIFY record_no = min(record_no) OVER (PARTITION BY song_id)
)
SELECT song_id, row_number() OVER (ORDER BY count(*) DESC, song_id)::INT AS chart_position,
       title, artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM credited JOIN names USING (song_id)
GROUP BY song_id, title, artist_name
QUALIFY chart_position <= 100
