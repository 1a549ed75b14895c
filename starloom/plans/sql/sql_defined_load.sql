SELECT release_year, level, count(*) AS plays, count(*) FILTER (matches > 0) AS matched_plays
FROM (
    SELECT level, min(year) FILTER (year > 0) AS release_year, count(title) AS matches
    FROM plays
    LEFT JOIN song_catalog ON song = title AND artist = artist_name AND length = duration
    GROUP BY plays.record_no, level
)
GROUP BY release_year, level
