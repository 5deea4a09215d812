SELECT tag_name,
    row_number() OVER (
        PARTITION BY tag_name ORDER BY score DESC NULLS LAST, view_count DESC NULLS LAST, id
    ) AS list_position,
    id AS question_id, title, score, view_count
FROM tagged
QUALIFY list_position <= 10
