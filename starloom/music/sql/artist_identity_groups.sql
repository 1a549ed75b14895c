WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id,
           nullif(lower(regexp_replace(artist_name, '^\s+|\s+$', '', 'g')), '') AS name
    FROM song_catalog WHERE artist_id IS NOT NULL
),
reached (artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reached.artist_id, b.artist_id
    FROM reached JOIN names AS a ON a.artist_id = other JOIN names AS b ON a.name = b.name
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY artist_id
