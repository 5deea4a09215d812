SELECT id, tags FROM source_questions WHERE tags IS NOT NULL
