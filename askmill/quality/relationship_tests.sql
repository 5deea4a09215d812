WITH links AS (
    SELECT post_type || '_owner' AS relationship, owner_user_id AS link,
        owner_user_id IN (SELECT id FROM users) AS found
    FROM posts
    UNION ALL
    SELECT post_type || '_editor', last_editor_user_id, last_editor_user_id IN (SELECT id FROM users)
    FROM posts
    UNION ALL SELECT 'answer_question', parent_id, parent_id IN (SELECT id FROM questions) FROM answers
    UNION ALL
    SELECT 'accepted_answer', accepted_answer_id, accepted_answer_id IN (SELECT id FROM answers)
    FROM questions
    UNION ALL
    SELECT 'accepted_own_answer', accepted_answer_id,
        EXISTS (FROM answers a WHERE a.id = q.accepted_answer_id AND a.parent_id = q.id)
    FROM questions q
)
SELECT relationship, count(link) AS checked_rows, count(link) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT link) FILTER (NOT found) AS orphan_values,
    count(link) FILTER (NOT found) = 0 AS passed
FROM unnest([
    'question_owner', 'question_editor', 'answer_owner', 'answer_editor', 'answer_question',
    'accepted_answer', 'accepted_own_answer'
]) tested (relationship)
LEFT JOIN links USING (relationship)
GROUP BY ALL
