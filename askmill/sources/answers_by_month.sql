SELECT id, owner_user_id, creation_date, score FROM source_answers
