WITH placed AS (
    SELECT * FROM standard_sales JOIN positions USING (postcode_key)
),
neighbours AS (
    SELECT a.postcode_key, b.postcode_key AS neighbour
    FROM positions AS a
    JOIN positions AS b ON b.eastings BETWEEN a.eastings - 500 AND a.eastings + 500
    WHERE (a.eastings - b.eastings) ^ 2 + (a.northings - b.northings) ^ 2 <= 500 ^ 2
)
SELECT sale.transaction_unique_identifier, sale.price,
       count(other.price) AS comparables, avg(other.price) AS comparable_avg_price
FROM placed AS sale
JOIN neighbours USING (postcode_key)
LEFT JOIN placed AS other
    ON other.postcode_key = neighbour AND other.property_type = sale.property_type
    AND other.date BETWEEN sale.date - 365 AND sale.date - 1
GROUP BY ALL
