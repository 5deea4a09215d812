SELECT q.id AS question_id, q.answer_count AS stated_count, count(DISTINCT a.id) AS actual_count,
    q.answer_count - count(DISTINCT a.id) AS difference
FROM questions q LEFT JOIN answers a ON a.parent_id = q.id
GROUP BY q.id, q.answer_count
HAVING q.answer_count IS DISTINCT FROM count(DISTINCT a.id)
