SELECT id AS answer_id, owner_user_id AS user_id, creation_date,
    count(*) OVER earlier AS prior_answers,
    coalesce(sum(score) OVER earlier, 0)::BIGINT AS prior_score,
    count(*) OVER recent AS recent_answers,
    max(creation_date) OVER earlier AS previous_answer_at
FROM answers
WHERE owner_user_id IS NOT NULL
WINDOW timeline AS (PARTITION BY owner_user_id ORDER BY epoch_us(creation_date)),
    earlier AS (timeline RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    recent AS (timeline RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING)
