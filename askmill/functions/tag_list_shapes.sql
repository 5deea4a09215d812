SELECT id, len(pieces) AS piece_count, pieces[1] AS first_piece, pieces[-1] AS last_piece
FROM (SELECT id, string_split(tags, '|') AS pieces FROM source_questions)
