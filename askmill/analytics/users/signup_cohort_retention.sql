WITH cohorts AS (
    SELECT id, date_trunc('month', creation_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM source_users
)
SELECT cohort_month, date_diff('month', cohort_month, creation_date::DATE) AS months_since,
    cohort_size, count(DISTINCT c.id) AS active_users, count(DISTINCT c.id) / cohort_size AS retention
FROM cohorts c JOIN posts ON owner_user_id = c.id
WHERE creation_date >= cohort_month
GROUP BY 1, 2, 3
