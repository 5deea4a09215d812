SELECT 'technology_trends' AS table_name, count(DISTINCT (tag_name, year(creation_date))) AS row_count,
    count(*) AS total
FROM tagged
UNION ALL
SELECT 'user_engagement', (SELECT count(*) FROM users), count(*)
FROM posts WHERE owner_user_id IN (SELECT id FROM users)
UNION ALL
SELECT 'question_quality_monthly', count(DISTINCT date_trunc('month', creation_date)), count(*)
FROM questions
UNION ALL
SELECT 'answer_performance', (SELECT count(*) FROM questions), count(*)
FROM answers WHERE parent_id IN (SELECT id FROM questions)
