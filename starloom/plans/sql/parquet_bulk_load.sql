SELECT 'staging_sale' AS table_name, count(*) AS row_count,
       count(*) FILTER (price IS NULL OR date IS NULL) AS incomplete_rows,
       coalesce(sum(price), 0)::BIGINT AS control_sum,
       min(date) AS first_date, max(date) AS last_date
FROM sale_history
UNION ALL
SELECT 'staging_postcode', count(*), count(*) FILTER (eastings IS NULL OR northings IS NULL),
       coalesce(sum(eastings), 0)::BIGINT, NULL, NULL
FROM grid_entries
