WITH placed AS (
    SELECT coalesce(nullif(lower(trim(location, characters)), ''), '(unknown)') AS place, reputation,
        (SELECT count(*) FROM questions WHERE owner_user_id = u.id) AS asked,
        (SELECT count(*) FROM answers WHERE owner_user_id = u.id) AS answered
    FROM users u, white_space
)
SELECT place, count(*) AS user_count, count(*) FILTER (asked + answered > 0) AS posting_users,
    sum(asked)::BIGINT AS question_count, sum(answered)::BIGINT AS answer_count,
    avg(reputation) AS mean_reputation
FROM placed
GROUP BY place
