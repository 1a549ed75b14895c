WITH kept AS (
    SELECT * FROM grid_editions WHERE postcode_key <> ''
    QUALIFY row_number() OVER (
        PARTITION BY edition, postcode_key
        ORDER BY eastings NULLS LAST, northings NULLS LAST, admin_district_code NULLS LAST) = 1
),
sold AS (
    SELECT postcode_key, count(*) AS sales FROM (SELECT DISTINCT * FROM added_sales) GROUP BY ALL
)
SELECT postcode_key AS postcode,
       CASE WHEN o.edition IS NULL THEN 'added'
            WHEN n.edition IS NULL THEN 'removed'
            WHEN o.admin_district_code IS DISTINCT FROM n.admin_district_code THEN 'reassigned'
            WHEN o.eastings IS DISTINCT FROM n.eastings OR o.northings IS DISTINCT FROM n.northings
            THEN 'moved' ELSE 'unchanged' END AS outcome,
       o.admin_district_code AS old_district_code, n.admin_district_code AS new_district_code,
       coalesce(sales, 0) AS sale_count
FROM (SELECT * FROM kept WHERE edition = 'old') AS o
FULL JOIN (SELECT * FROM kept WHERE edition = 'new') AS n USING (postcode_key)
LEFT JOIN sold USING (postcode_key)
