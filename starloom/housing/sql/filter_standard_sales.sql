SELECT transaction_unique_identifier, price, date, year, postcode_key AS postcode, property_type,
       district
FROM standard_sales
