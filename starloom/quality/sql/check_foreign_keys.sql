WITH used AS (
    SELECT 'sale_postcode' AS check_name, postcode_key AS key FROM added_sales
    UNION ALL SELECT 'postcode_district', admin_district_code FROM postcode_grid
    UNION ALL SELECT 'change_sale', transaction_unique_identifier FROM price_paid_monthly
    WHERE record_status IN ('C', 'D')
    UNION ALL SELECT 'songplay_user', user_id::VARCHAR FROM plays
),
known AS (
    SELECT 'sale_postcode' AS check_name, postcode_key AS key FROM grid_entries
    UNION SELECT 'postcode_district', region_code FROM region_names
    UNION SELECT 'change_sale', transaction_unique_identifier FROM sale_history
    WHERE record_status = 'A'
    UNION SELECT 'songplay_user', user_id::VARCHAR FROM plays
    WHERE file_date >= (SELECT date_trunc('month', max(file_date)) FROM activity_log)
)
SELECT check_name, count(used.key) AS rows_checked,
       count(used.key) - count(known.key) AS violations,
       count(DISTINCT used.key) - count(DISTINCT known.key) AS missing_keys,
       violations = 0 AS passed
FROM (
    SELECT unnest(['sale_postcode', 'postcode_district', 'change_sale', 'songplay_user'])
        AS check_name
)
LEFT JOIN used USING (check_name)
LEFT JOIN known USING (check_name, key)
GROUP BY check_name
