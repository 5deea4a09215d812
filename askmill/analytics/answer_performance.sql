SELECT q.id AS question_id, count(a.id) AS answer_rows, count(DISTINCT a.owner_user_id) AS answerers,
    max(a.score) AS best_score,
    date_sub('second', q.creation_date, min(a.creation_date)) AS first_answer_seconds,
    date_sub('second', q.creation_date, min(a.creation_date) FILTER (a.id = q.accepted_answer_id))
        AS accepted_answer_seconds
FROM questions q LEFT JOIN answers a ON a.parent_id = q.id
GROUP BY q.id, q.creation_date
