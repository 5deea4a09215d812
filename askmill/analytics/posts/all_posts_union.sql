SELECT 'question' AS post_type, id AS post_id, id AS question_id, owner_user_id, creation_date, score,
    view_count
FROM questions
UNION ALL
SELECT 'answer', id, parent_id, owner_user_id, creation_date, score,
    CASE WHEN regexp_full_match(view_count, '[0-9]{1,18}') THEN view_count::BIGINT END
FROM answers
