SELECT q.id AS question_id, q.view_count, a.id AS answer_id, a.owner_user_id, a.score, a.creation_date
FROM (SELECT * FROM questions ORDER BY view_count DESC NULLS LAST, id LIMIT 100) q
JOIN answers a ON a.parent_id = q.id
