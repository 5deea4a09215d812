SELECT u.id AS user_id, display_name, reputation,
    count(*) FILTER (post_type = 'question') AS question_count,
    count(*) FILTER (post_type = 'answer') AS answer_count,
    (
        SELECT count(*)
        FROM answers a JOIN questions q ON q.id = a.parent_id AND q.accepted_answer_id = a.id
        WHERE a.owner_user_id = u.id
    ) AS accepted_count,
    coalesce(sum(score), 0)::BIGINT AS total_score,
    min(p.creation_date) AS first_post_at, max(p.creation_date) AS last_post_at
FROM users u LEFT JOIN posts p ON p.owner_user_id = u.id
GROUP BY u.id, display_name, reputation
