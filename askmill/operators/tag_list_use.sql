SELECT piece, count(DISTINCT id) AS question_count
FROM (SELECT id, unnest(string_split(tags, '|')) AS piece FROM source_questions)
GROUP BY piece
