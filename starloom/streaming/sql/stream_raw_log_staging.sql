SELECT file_path, count(*) AS line_count,
       count(*) FILTER (all_fit IS NULL) AS malformed,
       count(all_fit) FILTER (page IS DISTINCT FROM 'NextSong') AS other_events,
       count(*) FILTER (page = 'NextSong' AND (ts IS NULL OR user_id IS NULL)) AS invalid_plays,
       count(*) FILTER (page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL) AS valid_plays
FROM log_lines LEFT JOIN parsed_events USING (record_no)
GROUP BY file_path
