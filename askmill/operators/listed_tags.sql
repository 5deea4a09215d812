SELECT p.id AS question_id, t.id AS tag_id, t.tag_name
FROM (SELECT id, unnest(string_split(tags, '|')) AS piece FROM source_questions) p
JOIN tags t ON t.tag_name = trim(p.piece, (SELECT characters FROM white_space))
