SELECT table_name, column_name, latest_at,
    date_sub('day', latest_at, TIMESTAMP '2024-04-01') AS age_days,
    later_rows,
    coalesce(latest_at > TIMESTAMP '2024-04-01' - INTERVAL 32 DAY, false) AS passed
FROM (
    SELECT 'posts_questions' AS table_name, 'last_activity_date' AS column_name,
        max(last_activity_date) FILTER (last_activity_date < '2024-04-01') AS latest_at,
        count(*) FILTER (last_activity_date >= '2024-04-01') AS later_rows
    FROM source_questions
    UNION ALL
    SELECT 'posts_answers', 'last_activity_date',
        max(last_activity_date) FILTER (last_activity_date < '2024-04-01'),
        count(*) FILTER (last_activity_date >= '2024-04-01')
    FROM source_answers
    UNION ALL
    SELECT 'users', 'last_access_date',
        max(last_access_date) FILTER (last_access_date < '2024-04-01'),
        count(*) FILTER (last_access_date >= '2024-04-01')
    FROM source_users
)
