WITH days AS (
    SELECT DISTINCT owner_user_id AS user_id, creation_date::DATE AS day
    FROM posts WHERE owner_user_id IS NOT NULL
),
started AS (
    SELECT d.*, max(CASE WHEN b.day IS NULL THEN d.day END) OVER (PARTITION BY d.user_id ORDER BY d.day)
        AS start
    FROM days d LEFT JOIN days b ON b.user_id = d.user_id AND b.day + 1 = d.day
)
SELECT user_id, count(*) AS active_days, count(DISTINCT start) AS streak_count,
    max(day - start + 1)::BIGINT AS longest_days,
    first(start ORDER BY day - start DESC, start) AS longest_start
FROM started
GROUP BY user_id
