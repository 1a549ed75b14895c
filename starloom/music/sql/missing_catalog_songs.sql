WITH unmatched AS (
    SELECT artist, song, count(*) AS unmatched_plays
    FROM plays ANTI JOIN song_catalog ON song = title AND artist = artist_name AND length = duration
    WHERE artist IS NOT NULL AND song IS NOT NULL
    GROUP BY artist, song
)
SELECT artist, song, unmatched_plays,
       CASE WHEN song = title AND artist = artist_name THEN 'length'
            WHEN title IS NOT NULL THEN 'spelling' ELSE 'absent' END AS cause,
       song_id AS candidate_song_id
FROM unmatched
LEFT JOIN song_catalog
    ON lower(regexp_replace(song, '^\s+|\s+$', '', 'g'))
        = lower(regexp_replace(title, '^\s+|\s+$', '', 'g'))
    AND lower(regexp_replace(artist, '^\s+|\s+$', '', 'g'))
        = lower(regexp_replace(artist_name, '^\s+|\s+$', '', 'g'))
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY cause, song_id NULLS LAST) = 1
