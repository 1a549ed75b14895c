SELECT district, year,
       row_number() OVER (
           PARTITION BY district, year ORDER BY price DESC, date, transaction_unique_identifier
       )::INT AS price_position,
       transaction_unique_identifier, price, date, property_type
FROM standard_sales
QUALIFY price_position <= 3
