-- The cleaned relations that the statements in the sql folders have in common.
WITH log_events AS (
    SELECT * REPLACE (
               try_cast(regexp_extract(user_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS user_id),
           epoch_ms(ts) AS start_time
    FROM activity_log
),
plays AS (
    SELECT * FROM log_events WHERE page = 'NextSong'
),
session_steps AS (
    SELECT artist, song,
           lead(artist) OVER session AS next_artist, lead(song) OVER session AS next_song
    FROM (
        SELECT * FROM plays
        WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
          AND artist IS NOT NULL AND song IS NOT NULL
        QUALIFY record_no = min(record_no) OVER (PARTITION BY session_id, item_in_session)
    )
    WINDOW session AS (PARTITION BY session_id ORDER BY item_in_session)
),
lake_songplays AS (
    SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
           year(start_time)::INT AS year, month(start_time)::INT AS month
    FROM plays
    LEFT JOIN song_catalog ON song = title AND artist = artist_name AND length = duration
),
rounded_songplays AS (
    SELECT md5(session_id || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
           date_trunc('second', start_time) AS start_time,
           user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM plays
    LEFT JOIN song_catalog
        ON song = title AND artist = artist_name AND round(length) = round(duration)
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
),
listens AS (
    SELECT file_date, record_no, artist, nullif(song, '') AS song,
           nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
           try_cast(regexp_extract(user_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS user_id,
           try_cast(regexp_extract(session_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS session_id,
           try_cast(regexp_extract(item_in_session, '^\s*([+-]?\d+)\s*$', 1) AS INT)
               AS item_in_session,
           CASE WHEN isfinite(number) THEN number END AS length
    FROM (
        SELECT *, try_cast(regexp_extract(length, '^\s*([-+.\deE]+)\s*$', 1) AS FLOAT) AS number
        FROM event_export
    )
    WHERE artist <> ''
),
json_objects AS (
    SELECT * REPLACE (CASE WHEN json_valid(line) THEN line END AS line) FROM (
        SELECT 'log' AS source, record_no, file_path, line FROM log_lines
        UNION ALL
        SELECT 'song', record_no, file_path, line FROM song_files WHERE suffix(file_path, '.json')
    )
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
),
json_numbers AS (
    SELECT source, record_no, map(list(field), list(CASE WHEN fits THEN text END)) AS numbers,
           list(field) FILTER (text IS NOT NULL AND NOT fits) AS misfits,
           bool_and(text IS NULL OR fits) AS all_fit
    FROM (
        SELECT source, record_no, field,
               nullif(regexp_replace(line ->> field, '^\s+|\s+$', '', 'g'), '') AS text,
               coalesce(CASE kind
                   WHEN 'double' THEN text ~ '^[-+.\deE]+$' AND isfinite(try_cast(text AS DOUBLE))
                   WHEN 'bigint' THEN text ~ '^[+-]?\d+$' AND try_cast(text AS BIGINT) IS NOT NULL
                   ELSE text ~ '^[+-]?\d+$' AND try_cast(text AS INT) IS NOT NULL
               END, false) AS fits
        FROM json_objects
        JOIN (VALUES
            ('log', 'itemInSession', 'int'), ('log', 'length', 'double'),
            ('log', 'registration', 'double'), ('log', 'sessionId', 'bigint'),
            ('log', 'status', 'int'), ('log', 'ts', 'bigint'), ('log', 'userId', 'bigint'),
            ('song', 'num_songs', 'int'), ('song', 'artist_latitude', 'double'),
            ('song', 'artist_longitude', 'double'), ('song', 'duration', 'double'),
            ('song', 'year', 'int')
        ) AS numeric_fields (source, field, kind) USING (source)
    )
    GROUP BY source, record_no
),
parsed_events AS (
    SELECT record_no, all_fit,
           line ->> 'artist' AS artist, line ->> 'auth' AS auth,
           line ->> 'firstName' AS first_name, line ->> 'gender' AS gender,
           numbers['itemInSession']::INT AS item_in_session, line ->> 'lastName' AS last_name,
           numbers['length']::DOUBLE AS length, line ->> 'level' AS level,
           line ->> 'location' AS location, line ->> 'method' AS method, line ->> 'page' AS page,
           numbers['registration']::DOUBLE AS registration,
           numbers['sessionId']::BIGINT AS session_id, line ->> 'song' AS song,
           numbers['status']::INT AS status, numbers['ts']::BIGINT AS ts,
           line ->> 'userAgent' AS user_agent, numbers['userId']::BIGINT AS user_id
    FROM json_objects JOIN json_numbers USING (source, record_no)
    WHERE source = 'log'
),
parsed_songs AS (
    SELECT all_fit, file_path, numbers['num_songs']::INT AS num_songs,
           line ->> 'artist_id' AS artist_id,
           numbers['artist_latitude']::DOUBLE AS artist_latitude,
           numbers['artist_longitude']::DOUBLE AS artist_longitude,
           line ->> 'artist_location' AS artist_location, line ->> 'artist_name' AS artist_name,
           line ->> 'song_id' AS song_id, line ->> 'title' AS title,
           numbers['duration']::DOUBLE AS duration, numbers['year']::INT AS year
    FROM json_objects JOIN json_numbers USING (source, record_no)
    WHERE source = 'song'
),
sale_history AS (
    SELECT * REPLACE (try_cast(regexp_extract(price, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS price),
           try_cast(regexp_extract(date_of_transfer, '^\s*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS date,
           upper(regexp_replace(postcode, '\s', '', 'g')) AS postcode_key,
           upper(regexp_replace(postcode, '^\s+|\s+$| ', '', 'g')) AS stored_postcode,
           trim(trim(transaction_unique_identifier, '}'), '{') AS id,
           CASE property_type WHEN 'D' THEN 'detached' WHEN 'S' THEN 'semi-detached'
               WHEN 'T' THEN 'terraced' WHEN 'F' THEN 'flat' WHEN 'O' THEN 'other' END AS type,
           coalesce(old_new = 'Y', false) AS is_new,
           CASE duration WHEN 'F' THEN 'freehold' ELSE 'leasehold' END AS tenure,
           concat_ws('; ', coalesce(nullif(street, ''), 'None'), coalesce(nullif(paon, ''), 'None'),
                     nullif(saon, '')) AS address
    FROM (SELECT * FROM price_paid UNION ALL BY NAME SELECT * FROM price_paid_monthly)
),
sale_records AS (
    SELECT *, year(date)::INT AS year FROM sale_history WHERE release_date IS NULL
),
added_sales AS (
    SELECT * FROM sale_records WHERE record_status = 'A'
),
sale_facts AS (
    SELECT nullif(id, '') AS id, price, date, nullif(stored_postcode, '') AS postcode,
           address AS property_address, year, month(date)::INT AS month
    FROM added_sales
    WHERE transaction_unique_identifier <> '' AND added_sales.postcode <> ''
),
standard_sales AS (
    SELECT DISTINCT * FROM added_sales
    WHERE ppd_category_type IS DISTINCT FROM 'B' AND price > 0 AND date IS NOT NULL
),
sales_in_force AS (
    SELECT * FROM sale_history
    WHERE record_status = 'A' OR (release_date IS NOT NULL AND record_status IN ('C', 'D'))
    QUALIFY record_status <> 'D' AND row_number() OVER (
        PARTITION BY transaction_unique_identifier
        ORDER BY release_date DESC NULLS LAST, record_no DESC) = 1
),
grid_editions AS (
    SELECT * REPLACE (
               try_cast(regexp_extract(eastings, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS eastings,
               try_cast(regexp_extract(northings, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS northings),
           upper(regexp_replace(postcode, '\s', '', 'g')) AS postcode_key,
           upper(regexp_replace(postcode, '^\s+|\s+$| ', '', 'g')) AS stored_postcode,
           CASE country_code[1] WHEN 'E' THEN 'England' WHEN 'W' THEN 'Wales'
               WHEN 'S' THEN 'Scotland' WHEN 'N' THEN 'Northern Ireland' END AS country
    FROM (
        SELECT 'old' AS edition, * FROM postcode_grid
        UNION ALL
        SELECT 'new', * FROM postcode_grid_next
    )
),
grid_entries AS (
    SELECT * FROM grid_editions WHERE edition = 'old'
),
positions AS (
    SELECT postcode_key, eastings, northings FROM grid_entries
    WHERE eastings BETWEEN 1 AND 700000 AND northings BETWEEN 1 AND 1300000
    QUALIFY row_number() OVER (PARTITION BY postcode_key ORDER BY eastings, northings) = 1
),
district_names AS (
    SELECT region_code AS admin_district_code, arg_max(region_name, line_no) AS district_name
    FROM region_names
    GROUP BY region_code
),
-- The inverse Transverse Mercator projection of each entry, on each grid that covers it.
geocoded_entries AS (
    SELECT grid_entries.*, grid,
           (a - b) / (a + b) AS n,
           scale * (a + b) / 2 * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
           (northings::DOUBLE - north) / radius + (phi
               + ((-3 * n / 2 + 9 * n ^ 3 / 16) * sin(2 * phi) + 15 * n ^ 2 / 16 * sin(4 * phi)
               - 35 * n ^ 3 / 48 * sin(6 * phi))) AS y,
           (eastings::DOUBLE - east) / radius AS x,
           n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 AS b1,
           n ^ 2 / 48 + n ^ 3 / 15 AS b2,
           17 * n ^ 3 / 480 AS b3,
           y - (b1 * sin(2 * y) * cosh(2 * x) + b2 * sin(4 * y) * cosh(4 * x)
               + b3 * sin(6 * y) * cosh(6 * x)) AS xi,
           x - (b1 * cos(2 * y) * sinh(2 * x) + b2 * cos(4 * y) * sinh(4 * x)
               + b3 * cos(6 * y) * sinh(6 * x)) AS eta,
           asin(sin(xi) / cosh(eta)) AS chi,
           degrees(chi + ((2 * n - 2 * n ^ 2 / 3 - 2 * n ^ 3) * sin(2 * chi)
               + (7 * n ^ 2 / 3 - 8 * n ^ 3 / 5) * sin(4 * chi)
               + 56 * n ^ 3 / 15 * sin(6 * chi))) AS latitude,
           meridian + degrees(atan2(sinh(eta), cos(xi))) AS longitude
    FROM grid_entries
    JOIN (VALUES
        ('national', 6377563.396::DOUBLE, 6356256.909::DOUBLE, 0.9996012717::DOUBLE, radians(49),
         -2, 400000, -100000, 1, 700000, 1, 1300000),
        ('utm30', 6378137, 6356752.314245, 0.9996, 0, -3, 500000, 0, 100000, 999999, 0, 10000000)
    ) AS grids (grid, a, b, scale, phi, meridian, east, north, min_x, max_x, min_y, max_y)
        ON eastings BETWEEN min_x AND max_x AND northings BETWEEN min_y AND max_y
),
postcode_dimension AS (
    SELECT grid, stored_postcode, district_name, country,
           longitude::FLOAT AS longitude, latitude::FLOAT AS latitude
    FROM geocoded_entries JOIN district_names USING (admin_district_code)
    WHERE stored_postcode <> '' AND admin_district_code <> '' AND district_name <> ''
      AND country IS NOT NULL
)
