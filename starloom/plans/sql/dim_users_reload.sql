WITH batches AS (
    SELECT DISTINCT date_trunc('month', file_date) AS month,
           user_id, first_name, last_name, gender, level
    FROM plays WHERE user_id IS NOT NULL
)
SELECT 'append' AS load_mode, * EXCLUDE (month) FROM batches
UNION ALL
SELECT 'replace', * EXCLUDE (month) FROM batches QUALIFY month = max(month) OVER ()
