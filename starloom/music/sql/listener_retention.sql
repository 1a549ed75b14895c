WITH weeks AS (
    SELECT user_id, date_trunc('week', start_time)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT user_id) AS listeners, cohort_size, listeners / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
