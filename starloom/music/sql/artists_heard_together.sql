WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT session_id, artist FROM plays WHERE session_id IS NOT NULL)
)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS shared_sessions,
       count(*) / (a.sessions + b.sessions - count(*)) AS similarity
FROM heard AS a JOIN heard AS b ON a.session_id = b.session_id AND a.artist < b.artist
GROUP BY a.artist, b.artist, a.sessions, b.sessions
HAVING count(*) >= 3
