SELECT 'posts_questions' AS table_name, id, owner_user_id, creation_date, last_activity_date, score
FROM raw_questions
UNION ALL
SELECT 'posts_answers', id, owner_user_id, creation_date, last_activity_date, score FROM answers
