SELECT id, creation_date FROM raw_questions
