WITH places AS (
    SELECT postcode_key, country, admin_district_code AS district_code FROM grid_entries
    QUALIFY row_number() OVER (
        PARTITION BY postcode_key
        ORDER BY admin_district_code NULLS LAST, country_code NULLS LAST) = 1
)
SELECT year,
       (3 - grouping(country) - grouping(district_code) - grouping(property_type))::INT AS depth,
       country, district_code, property_type,
       count(*) AS sale_count, sum(price)::BIGINT AS total_price, avg(price) AS avg_price
FROM standard_sales LEFT JOIN places USING (postcode_key)
GROUP BY year, ROLLUP (country, district_code, property_type)
