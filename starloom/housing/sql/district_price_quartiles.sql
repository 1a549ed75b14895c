SELECT district, year, count(*) AS sale_count, quantile_cont(price, 0.25) AS lower_quartile,
       quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS upper_quartile
FROM standard_sales
GROUP BY district, year
