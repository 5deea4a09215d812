WITH active AS (
    SELECT owner_user_id, date_trunc('month', creation_date) AS month,
        bool_or(post_type = 'question') AS asked, bool_or(post_type = 'answer') AS answered
    FROM posts
    WHERE owner_user_id IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT *, month = min(month) OVER (PARTITION BY owner_user_id) AS is_new,
        EXISTS (
            FROM active b WHERE b.owner_user_id = a.owner_user_id AND b.month + INTERVAL 1 MONTH = a.month
        ) AS is_retained
    FROM active a
)
SELECT month::DATE AS activity_month, count(*) AS active_users, count(*) FILTER (asked) AS askers,
    count(*) FILTER (answered) AS answerers, count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (is_retained) AS retained_users,
    count(*) FILTER (NOT is_new AND NOT is_retained) AS returning_users
FROM judged
GROUP BY month
