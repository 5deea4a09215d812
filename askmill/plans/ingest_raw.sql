WITH declared AS (
    SELECT table_name, column_name, ordinal_position::BIGINT AS column_position,
        CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END
            AS data_type
    FROM information_schema.columns
),
counts AS (
    SELECT 'posts_questions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_questions
    UNION ALL BY NAME
    SELECT 'posts_answers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM answers
    UNION ALL BY NAME SELECT 'users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM users
    UNION ALL BY NAME SELECT 'tags' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM tags
)
SELECT table_name, column_name, column_position, data_type, row_count, filled_count
FROM counts UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
JOIN declared USING (table_name, column_name)
