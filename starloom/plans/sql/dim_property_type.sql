SELECT DISTINCT transaction_unique_identifier,
       dense_rank() OVER (ORDER BY type, is_new, tenure) - 1 AS property_id,
       type, is_new, tenure AS duration
FROM added_sales
WHERE type IS NOT NULL
