SELECT cell_metres, eastings // cell_metres * cell_metres AS cell_east,
       northings // cell_metres * cell_metres AS cell_north, year,
       count(*) AS sale_count, avg(price) AS avg_price
FROM (
    SELECT *, unnest([1000, 10000, 100000]) AS cell_metres
    FROM standard_sales JOIN positions USING (postcode_key)
)
GROUP BY ALL
