WITH states AS (
    SELECT day AS release_date, is_after, transaction_unique_identifier AS id,
           date_trunc('month', date)::DATE AS sale_month, price
    FROM (SELECT DISTINCT release_date AS day FROM price_paid_monthly),
         (VALUES (false), (true)) AS moments (is_after),
         sale_history
    WHERE (release_date IS NULL AND record_status = 'A')
       OR (record_status IN ('A', 'C', 'D')
           AND (release_date < day OR (is_after AND release_date = day)))
    QUALIFY row_number() OVER (
            PARTITION BY day, is_after, transaction_unique_identifier
            ORDER BY sale_history.release_date DESC NULLS LAST, record_no DESC) = 1
        AND record_status <> 'D' AND price > 0 AND date IS NOT NULL
        AND ppd_category_type IS DISTINCT FROM 'B'
),
sales AS (
    SELECT release_date, sale_month,
           max(price) FILTER (NOT is_after) AS old, max(price) FILTER (is_after) AS new
    FROM states
    GROUP BY release_date, sale_month, id
)
SELECT release_date, sale_month, count(old) AS previous_count, count(new) AS sale_count,
       count(*) FILTER (old IS NULL) AS entered, count(*) FILTER (new IS NULL) AS withdrawn,
       count(*) FILTER (old <> new) AS repriced,
       avg(old) AS previous_avg_price, avg(new) AS avg_price
FROM sales
GROUP BY release_date, sale_month
