WITH deleted AS (SELECT id FROM user_snapshots EXCEPT SELECT id FROM users),
stored AS (
    SELECT 'fact_questions' AS table_name, id, owner_user_id, last_editor_user_id FROM questions
    UNION ALL SELECT 'fact_answers', id, owner_user_id, last_editor_user_id FROM answers
)
SELECT table_name, stored.id AS post_id, CASE WHEN o.id IS NULL THEN owner_user_id END AS owner_user_id,
    CASE WHEN e.id IS NULL THEN last_editor_user_id END AS last_editor_user_id
FROM stored
LEFT JOIN deleted o ON o.id = stored.owner_user_id
LEFT JOIN deleted e ON e.id = stored.last_editor_user_id
