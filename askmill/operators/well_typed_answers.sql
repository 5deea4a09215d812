SELECT id, parent_id, score FROM source_answers WHERE post_type_id = 2
