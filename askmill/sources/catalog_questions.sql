SELECT * FROM source_questions
