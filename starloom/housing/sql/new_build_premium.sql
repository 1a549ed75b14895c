WITH kinds AS (
    SELECT county, year, type, is_new, count(*) AS sales, avg(price) AS mean
    FROM standard_sales GROUP BY ALL
)
SELECT n.county, n.year, n.type, n.sales AS new_count, e.sales AS established_count,
       n.mean AS new_avg_price, e.mean AS established_avg_price, n.mean / e.mean AS price_ratio
FROM kinds AS n
JOIN kinds AS e ON n.county IS NOT DISTINCT FROM e.county AND n.year = e.year AND n.type = e.type
WHERE n.is_new AND NOT e.is_new
