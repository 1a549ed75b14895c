SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist)::INT AS chart_position,
       artist, plays,
       plays / sum(plays) OVER (PARTITION BY location) AS share,
       share / (sum(plays) OVER (PARTITION BY artist) / sum(plays) OVER ()) AS lift
FROM (
    SELECT location, artist, count(*) AS plays FROM plays
    WHERE location IS NOT NULL AND artist IS NOT NULL
    GROUP BY ALL
)
QUALIFY chart_position <= 5
