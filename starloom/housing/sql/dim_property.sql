SELECT address AS property_address, type AS property_type, is_new, tenure AS duration
FROM added_sales
WHERE type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY address ORDER BY date DESC NULLS LAST, transaction_unique_identifier DESC) = 1
