SELECT answer_position, count(*) AS answer_rows, count(DISTINCT parent_id) AS question_count,
    count(*) FILTER (accepted) AS accepted_rows, count(*) FILTER (accepted) / count(*) AS accepted_rate,
    avg(score) AS mean_score
FROM (
    SELECT a.parent_id, a.score, a.id = q.accepted_answer_id AS accepted,
        dense_rank() OVER (PARTITION BY q.id ORDER BY a.creation_date, a.id) AS answer_position
    FROM answers a JOIN questions q ON q.id = a.parent_id
)
GROUP BY answer_position
