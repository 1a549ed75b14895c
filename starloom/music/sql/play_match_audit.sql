SELECT date_trunc('month', file_date)::DATE AS file_month, count(*) AS plays,
       count(*) FILTER (exact > 0) AS exact_plays, sum(exact)::BIGINT AS exact_pairs,
       count(*) FILTER (rounded > 0) AS rounded_plays, sum(rounded)::BIGINT AS rounded_pairs,
       count(*) FILTER (song_ids > 1) AS ambiguous_plays
FROM (
    SELECT file_date, count(title) AS rounded, count(*) FILTER (length = duration) AS exact,
           count(DISTINCT song_id) FILTER (length = duration) AS song_ids
    FROM plays
    LEFT JOIN song_catalog
        ON song = title AND artist = artist_name AND round(length) = round(duration)
    GROUP BY plays.record_no, file_date
)
GROUP BY file_month
