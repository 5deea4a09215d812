SELECT * FROM raw_questions
