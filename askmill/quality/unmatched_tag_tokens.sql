WITH letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, 'abcdefghijklmnopqrstuvwxyz' AS small
),
unmatched AS (
    SELECT piece AS token, count(*) AS occurrences, count(DISTINCT id) AS question_count
    FROM tag_pieces ANTI JOIN tags ON tag_name = piece
    GROUP BY piece
)
SELECT unmatched.*,
    CASE
        WHEN token = '' THEN 'empty'
        WHEN translate(token, capitals, small)
            IN (SELECT translate(tag_name, capitals, small) FROM tags, letters) THEN 'case'
        ELSE 'unknown'
    END AS cause
FROM unmatched, letters
