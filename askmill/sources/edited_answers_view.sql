SELECT id, last_editor_user_id FROM source_answers WHERE last_edit_date IS NOT NULL
