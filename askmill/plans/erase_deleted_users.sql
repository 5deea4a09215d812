WITH deleted AS (SELECT id FROM user_snapshots EXCEPT SELECT id FROM users),
stored AS (
    SELECT unnest(['landing', 'raw']) AS layer, 'posts_questions' AS table_name, owner_user_id, last_editor_user_id
    FROM raw_questions
    UNION ALL SELECT unnest(['landing', 'raw', 'trusted']), 'posts_answers', owner_user_id, last_editor_user_id FROM answers
    UNION ALL SELECT 'trusted', 'posts_questions', owner_user_id, last_editor_user_id FROM questions
    UNION ALL SELECT 'marts', 'fact_questions', owner_user_id, last_editor_user_id FROM questions
    UNION ALL SELECT 'marts', 'fact_answers', owner_user_id, last_editor_user_id FROM answers
)
SELECT layer, table_name, count(*) FILTER (o.id IS NOT NULL OR e.id IS NOT NULL) AS erased_rows, count(*) AS row_count,
    count(owner_user_id) FILTER (o.id IS NULL) AS owned_rows,
    count(last_editor_user_id) FILTER (e.id IS NULL) AS edited_rows
FROM stored
LEFT JOIN deleted o ON o.id = owner_user_id
LEFT JOIN deleted e ON e.id = last_editor_user_id
GROUP BY ALL
UNION ALL
SELECT 'landing', 'users', count(d.id), count(*) - count(d.id), NULL, NULL
FROM (SELECT id FROM users UNION ALL SELECT id FROM user_snapshots) landed
LEFT JOIN deleted d ON d.id = landed.id
