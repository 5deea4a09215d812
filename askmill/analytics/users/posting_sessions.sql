WITH gaps AS (
    SELECT *,
        epoch_us(creation_date)
            - lag(epoch_us(creation_date)) OVER (PARTITION BY owner_user_id ORDER BY creation_date) AS gap
    FROM posts
    WHERE owner_user_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 1800000000) OVER (PARTITION BY owner_user_id ORDER BY creation_date)
            AS session
    FROM gaps
)
SELECT owner_user_id AS user_id, min(creation_date) AS session_start,
    max(creation_date) AS session_end, count(*) FILTER (post_type = 'question') AS question_count,
    count(*) FILTER (post_type = 'answer') AS answer_count
FROM numbered
GROUP BY owner_user_id, session
