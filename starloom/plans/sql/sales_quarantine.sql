SELECT transaction_unique_identifier, reasons, count(*) AS copies
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN record_status IS DISTINCT FROM 'A' THEN 'not_added' END,
        CASE WHEN ppd_category_type = 'B' THEN 'additional' END,
        CASE WHEN price IS NULL OR price <= 0 THEN 'bad_price' END,
        CASE WHEN date IS NULL THEN 'bad_date' END,
        CASE WHEN type IS NULL THEN 'bad_type' END,
        CASE WHEN coalesce(postcode_key, '') = '' THEN 'no_postcode'
             WHEN postcode_key NOT IN (SELECT postcode_key FROM grid_entries)
             THEN 'unknown_postcode' END
    ) AS reasons
    FROM sale_records
)
WHERE reasons <> ''
GROUP BY ALL
