SELECT id AS answer_id, parent_id AS question_id, owner_user_id, score, comment_count,
    creation_date, last_edit_date, last_activity_date, last_editor_user_id,
    community_owned_date IS NOT NULL AS is_community_owned
FROM answers
