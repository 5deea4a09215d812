SELECT table_name, coalesce(strftime(creation_date, '%Y-%m'), 'none') AS partition_month,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    coalesce(sum(measure), 0)::BIGINT AS measure_sum
FROM (
    SELECT 'posts_questions' AS table_name, id, creation_date, score AS measure FROM questions
    UNION ALL SELECT 'posts_answers', id, creation_date, score FROM answers
    UNION ALL SELECT 'users', id, creation_date, reputation FROM source_users
    UNION ALL SELECT 'tags', id, NULL, "count" FROM tags
)
GROUP BY ALL
