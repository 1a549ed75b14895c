SELECT transaction_unique_identifier, price, date, postcode_key AS postcode, property_type,
       ppd_category_type, release_date
FROM sales_in_force
