SELECT a.id AS answer_id, a.parent_id AS question_id, a.creation_date AS answered_at,
    a.score AS answer_score, a.owner_user_id AS answerer_id, author.display_name AS answerer_name,
    author.reputation AS answerer_reputation, q.title AS question_title, q.creation_date AS asked_at,
    q.owner_user_id AS asker_id, asker.display_name AS asker_name,
    coalesce(q.accepted_answer_id = a.id, false) AS is_accepted,
    coalesce(q.owner_user_id = a.owner_user_id, false) AS is_self_answer
FROM answers a
LEFT JOIN questions q ON q.id = a.parent_id
LEFT JOIN users author ON author.id = a.owner_user_id
LEFT JOIN users asker ON asker.id = q.owner_user_id
