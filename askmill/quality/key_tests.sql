WITH key_values AS (
    SELECT 'posts_questions' AS table_name, 'id' AS column_name, id::VARCHAR AS value
    FROM raw_questions
    UNION ALL SELECT 'posts_answers', 'id', id::VARCHAR FROM answers
    UNION ALL SELECT 'users', 'id', id::VARCHAR FROM users
    UNION ALL SELECT 'tags', 'id', id::VARCHAR FROM tags
    UNION ALL SELECT 'tags', 'tag_name', tag_name FROM tags
),
counted AS (SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS n FROM key_values)
SELECT table_name, column_name, count(n) AS row_count, count(n) - count(value) AS null_count,
    count(DISTINCT value) FILTER (n > 1) AS repeated_values,
    count(value) - count(DISTINCT value) AS surplus_rows,
    count(n) = count(DISTINCT value) AS passed
FROM (
    VALUES ('posts_questions', 'id'), ('posts_answers', 'id'), ('users', 'id'), ('tags', 'id'),
        ('tags', 'tag_name')
) tested (table_name, column_name)
LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
