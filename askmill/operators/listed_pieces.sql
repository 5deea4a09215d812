SELECT id, trim(piece, characters) AS tag_name
FROM (SELECT id, unnest(string_split(tags, '|')) AS piece FROM source_questions), white_space
