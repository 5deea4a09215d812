SELECT 'fact_questions' AS table_name, count(*) AS row_count,
    count(accepted_answer_id) AS flagged_count,
    coalesce(sum(date_sub('day', creation_date, last_activity_date)), 0)::BIGINT AS measure_sum
FROM questions
UNION ALL
SELECT 'fact_answers', count(*), count(community_owned_date), coalesce(sum(score), 0)::BIGINT
FROM answers
UNION ALL SELECT 'dim_users', count(*), NULL, coalesce(sum(reputation), 0)::BIGINT FROM users
UNION ALL SELECT 'dim_tags', count(*), NULL, coalesce(sum("count"), 0)::BIGINT FROM tags
UNION ALL SELECT 'bridge_question_tags', count(*), NULL, NULL FROM bridge
