SELECT tag_name, count(*) AS question_count, count(first_at) AS answered_count,
    count(accepted_answer_id) AS accepted_count, avg((first_at IS NULL)::INTEGER) AS unanswered_rate,
    median(date_sub('second', creation_date, first_at)::DOUBLE) AS median_wait_seconds
FROM tagged
LEFT JOIN (SELECT parent_id AS id, min(creation_date) AS first_at FROM answers GROUP BY ALL) USING (id)
GROUP BY tag_name
