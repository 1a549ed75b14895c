WITH checked AS (
    SELECT 'activity_log' AS table_name, count(*) AS rows_checked,
           unnest(['ts', 'user_id', 'session_id']) AS column_name,
           unnest([count(ts), count(nullif(user_id, '')), count(session_id)]) AS present
    FROM activity_log WHERE page = 'NextSong'
    UNION ALL
    SELECT 'song_catalog', count(*), unnest(['song_id', 'artist_id']),
           unnest([count(nullif(song_id, '')), count(nullif(artist_id, ''))])
    FROM song_catalog
    UNION ALL
    SELECT 'price_paid', count(*),
           unnest(['transaction_unique_identifier', 'price', 'date_of_transfer', 'postcode',
                   'property_type']),
           unnest([count(nullif(transaction_unique_identifier, '')), count(nullif(price, '')),
                   count(nullif(date_of_transfer, '')), count(nullif(postcode, '')),
                   count(nullif(property_type, ''))])
    FROM price_paid WHERE record_status = 'A'
    UNION ALL
    SELECT 'postcode_grid', count(*),
           unnest(['eastings', 'northings', 'country_code', 'admin_district_code']),
           unnest([count(nullif(eastings, '')), count(nullif(northings, '')),
                   count(nullif(country_code, '')), count(nullif(admin_district_code, ''))])
    FROM postcode_grid
)
SELECT table_name, column_name, rows_checked, rows_checked - present AS violations,
       violations = 0 AS passed
FROM checked
