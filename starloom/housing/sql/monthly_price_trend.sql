WITH series AS (
    SELECT county,
           unnest(
               generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)
           )::DATE AS month_start
    FROM standard_sales WHERE county IS NOT NULL
    GROUP BY county
),
smoothed AS (
    SELECT series.county, month_start, count(price) AS sale_count, avg(price) AS avg_price,
           (sum(count(price)) OVER twelve)::BIGINT AS rolling_count,
           sum(sum(price)) OVER twelve / nullif(rolling_count, 0) AS rolling_avg_price
    FROM series
    LEFT JOIN standard_sales AS sales
        ON sales.county = series.county AND date_trunc('month', date) = month_start
    GROUP BY series.county, month_start
    WINDOW twelve AS (PARTITION BY series.county ORDER BY month_start ROWS 11 PRECEDING)
)
SELECT *,
       rolling_avg_price / lag(rolling_avg_price, 12) OVER (
           PARTITION BY county ORDER BY month_start) AS yearly_ratio
FROM smoothed
