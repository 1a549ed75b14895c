SELECT transaction_unique_identifier, postcode_key AS postcode, date, price,
       lag(transaction_unique_identifier) OVER home AS previous_identifier,
       lag(price) OVER home AS previous_price,
       (date - lag(date) OVER home)::INT AS days_held,
       CASE WHEN days_held >= 365 THEN pow(price / previous_price, 365.25 / days_held) END
           AS yearly_factor
FROM standard_sales
WHERE postcode_key <> '' AND paon <> ''
WINDOW home AS (
    PARTITION BY postcode_key, coalesce(street, ''), paon, coalesce(saon, '')
    ORDER BY date, transaction_unique_identifier)
QUALIFY previous_price IS NOT NULL
