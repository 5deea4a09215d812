WITH earned AS (
    SELECT tag_name, a.owner_user_id AS user_id, count(*) AS answer_count,
        sum(coalesce(a.score, 0))::BIGINT AS total_score
    FROM tagged q JOIN answers a ON a.parent_id = q.id
    WHERE a.owner_user_id IS NOT NULL
    GROUP BY ALL
)
SELECT tag_name,
    row_number() OVER (
        PARTITION BY tag_name ORDER BY total_score DESC, answer_count DESC, user_id
    ) AS list_position,
    user_id, display_name, answer_count, total_score
FROM earned LEFT JOIN users ON id = user_id
QUALIFY list_position <= 10
