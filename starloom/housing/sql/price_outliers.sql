SELECT transaction_unique_identifier, price, median(price) OVER market AS median_price,
       CASE WHEN price > 5 * median_price THEN 'high'
            WHEN 5.0 * price < median_price THEN 'low' END AS direction
FROM standard_sales
WINDOW market AS (PARTITION BY district, property_type, year)
QUALIFY count(*) OVER market >= 5 AND direction IS NOT NULL
