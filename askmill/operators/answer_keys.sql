SELECT id AS answer_id, parent_id AS question_id, owner_user_id AS user_id FROM source_answers
