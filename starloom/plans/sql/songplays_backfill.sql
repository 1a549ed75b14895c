WITH songs AS (
    SELECT 'catalog' AS origin, song_id, artist_id, title, artist_name, duration FROM song_catalog
    UNION ALL
    SELECT 'backfill', song_id, artist_id, title, artist_name, duration FROM parsed_songs
)
SELECT record_no, song_id, artist_id, coalesce(origin, 'unmatched') AS origin
FROM plays
LEFT JOIN (SELECT * FROM songs WHERE song_id IS NOT NULL) AS songs
    ON song = title AND artist = artist_name AND length = duration
QUALIFY row_number() OVER (
    PARTITION BY record_no ORDER BY songs.origin = 'backfill', song_id, artist_id NULLS LAST) = 1
