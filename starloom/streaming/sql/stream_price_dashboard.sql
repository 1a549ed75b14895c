SELECT district, year(date)::INT AS year, count(*) AS sale_count,
       sum(price)::BIGINT AS total_price, avg(price) AS avg_price
FROM sales_in_force
WHERE ppd_category_type IS DISTINCT FROM 'B' AND price > 0 AND date IS NOT NULL
GROUP BY ALL
