WITH places AS (
    SELECT * FROM geocoded_entries WHERE grid = 'national' AND admin_district_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY postcode_key ORDER BY admin_district_code, eastings, northings) = 1
),
yearly AS (
    SELECT admin_district_code AS district_code, year, district_name AS district,
           count(*) AS sale_count, avg(price) AS avg_price,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM standard_sales
    JOIN places USING (postcode_key)
    LEFT JOIN district_names USING (admin_district_code)
    GROUP BY admin_district_code, year, district_name
)
SELECT yearly.*, 100 * (yearly.avg_price - earlier.avg_price) / earlier.avg_price AS change_pct
FROM yearly
LEFT JOIN yearly AS earlier
    ON earlier.district_code = yearly.district_code AND earlier.year = yearly.year - 1
