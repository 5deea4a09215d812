WITH scored AS (SELECT parent_id, id, max(score) AS score FROM answers GROUP BY ALL)
SELECT q.id AS question_id, q.accepted_answer_id, chosen.score AS accepted_score,
    first(better.id ORDER BY better.score DESC, better.id) AS best_answer_id,
    max(better.score) AS best_score, count(*) AS better_answers
FROM questions q
JOIN scored chosen ON chosen.parent_id = q.id AND chosen.id = q.accepted_answer_id
JOIN scored better ON better.parent_id = q.id AND better.score > chosen.score
GROUP BY ALL
