WITH considered AS (
    SELECT * FROM json_objects
    WHERE source = 'log' AND file_path ~ '^log_data/[^/]*/[^/]*/[^/]*\.json$'
),
fields AS (
    SELECT file_path, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM considered, json_each(line) AS field
    QUALIFY row_number() OVER (PARTITION BY record_no, field.key ORDER BY field.id) = 1
)
SELECT field_name, json_type, count(*) AS line_count,
       count(*) / (SELECT count(*) FROM considered) AS share,
       min(file_path) AS first_file, max(file_path) AS last_file
FROM fields
GROUP BY field_name, json_type
