SELECT id AS question_id, owner_user_id, accepted_answer_id, title, score, view_count, answer_count,
    comment_count, favorite_count, creation_date, last_edit_date, last_activity_date,
    last_editor_user_id, accepted_answer_id IS NOT NULL AS has_accepted_answer,
    date_sub('day', creation_date, last_activity_date) AS days_active
FROM questions
