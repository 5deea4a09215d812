SELECT id, parent_id, owner_user_id FROM source_answers
