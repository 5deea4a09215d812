SELECT id,
    accepted_answer_id IS NOT NULL AS has_accepted_answer,
    community_owned_date IS NOT NULL AS is_community_owned,
    last_edit_date IS NOT NULL AS was_edited
FROM source_questions
