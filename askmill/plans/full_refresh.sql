WITH stored AS (
    SELECT 'raw' AS layer, 'posts_questions' AS table_name, id, score AS measure FROM raw_questions
    UNION ALL SELECT 'trusted', 'posts_questions', id, score FROM questions
    UNION ALL SELECT unnest(['raw', 'trusted']), 'posts_answers', id, score FROM answers
    UNION ALL SELECT unnest(['raw', 'trusted']), 'users', id, reputation FROM users
    UNION ALL SELECT unnest(['raw', 'trusted']), 'tags', id, "count" FROM tags
    UNION ALL SELECT 'marts', * FROM mart_rows
),
names AS (
    SELECT unnest(['raw', 'trusted']) AS layer, table_name
    FROM unnest(['posts_questions', 'posts_answers', 'users', 'tags']) t (table_name)
    UNION ALL SELECT 'marts', unnest(['fact_questions', 'fact_answers', 'dim_users', 'dim_tags'])
)
SELECT layer, table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
    coalesce(sum(measure), 0)::BIGINT AS measure_sum
FROM names LEFT JOIN stored USING (layer, table_name)
GROUP BY ALL
UNION ALL
SELECT 'marts', 'bridge_question_tags', count(*), count(DISTINCT question_id), NULL FROM bridge
