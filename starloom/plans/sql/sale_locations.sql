WITH listed AS (
    SELECT postcode_key, CASE edition WHEN 'new' THEN 'current' ELSE 'former' END AS basis,
           eastings, northings
    FROM grid_editions
    WHERE eastings BETWEEN 1 AND 700000 AND northings BETWEEN 1 AND 1300000 AND postcode_key <> ''
    QUALIFY row_number() OVER (PARTITION BY postcode_key ORDER BY edition, eastings, northings) = 1
),
sales AS (
    SELECT DISTINCT transaction_unique_identifier, postcode_key, nullif(street, '') AS street,
           nullif(town_city, '') AS town_city, nullif(district, '') AS district,
           basis, eastings, northings
    FROM added_sales LEFT JOIN listed USING (postcode_key)
),
streets AS (
    SELECT street, town_city, district, avg(eastings) AS street_x, avg(northings) AS street_y
    FROM (SELECT DISTINCT street, town_city, district, postcode_key, eastings, northings FROM sales)
    GROUP BY ALL
),
towns AS (
    SELECT town_city, district, avg(eastings) AS town_x, avg(northings) AS town_y
    FROM (SELECT DISTINCT town_city, district, postcode_key, eastings, northings FROM sales)
    GROUP BY ALL
)
SELECT transaction_unique_identifier,
       CASE WHEN basis IS NOT NULL THEN basis WHEN street_x IS NOT NULL THEN 'street'
            WHEN town_x IS NOT NULL THEN 'town' ELSE 'unplaced' END AS basis,
       coalesce(eastings, street_x, town_x) AS eastings,
       coalesce(northings, street_y, town_y) AS northings
FROM sales
LEFT JOIN streets USING (street, town_city, district)
LEFT JOIN towns USING (town_city, district)
