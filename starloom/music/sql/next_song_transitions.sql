SELECT artist, song,
       row_number() OVER (
           PARTITION BY artist, song ORDER BY count(*) DESC, next_artist, next_song
       )::INT AS choice_no,
       next_artist, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS share
FROM session_steps
WHERE next_song IS NOT NULL
GROUP BY artist, song, next_artist, next_song
QUALIFY choice_no <= 3
