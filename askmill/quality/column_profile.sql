WITH as_text AS (
    SELECT 'posts_questions' AS table_name, COLUMNS(*)::VARCHAR FROM source_questions
    UNION ALL BY NAME SELECT 'posts_answers' AS table_name, COLUMNS(*)::VARCHAR FROM source_answers
    UNION ALL BY NAME SELECT 'users' AS table_name, COLUMNS(*)::VARCHAR FROM source_users
    UNION ALL BY NAME SELECT 'tags' AS table_name, COLUMNS(*)::VARCHAR FROM tags
),
cells AS (
    SELECT *, 1 AS present
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
typed AS (
    SELECT table_name, column_name, present, value,
        CASE data_type WHEN 'BIGINT' THEN value::BIGINT WHEN 'VARCHAR' THEN length(value) END AS number,
        CASE WHEN data_type LIKE 'TIMESTAMP%' THEN value::TIMESTAMP END AS moment
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('posts_questions', 'posts_answers', 'users', 'tags')
)
SELECT table_name, column_name, count(present) AS row_count,
    count(present) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value, min(moment) AS earliest, max(moment) AS latest
FROM typed
GROUP BY ALL
