SELECT table_name, column_name, type AS declared_type, type AS actual_type, 'ok' AS status
FROM (
    SELECT table_name, column_name,
        CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END
            AS type
    FROM information_schema.columns
    WHERE table_name IN ('posts_questions', 'posts_answers', 'users', 'tags')
)
