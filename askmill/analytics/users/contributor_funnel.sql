SELECT year(u.creation_date) AS signup_year, count(*) AS user_count, count(first_at) AS posters,
    count(*) FILTER (u.id IN (SELECT owner_user_id FROM answers)) AS answerers,
    count(*) FILTER (u.id IN (
        SELECT a.owner_user_id
        FROM answers a JOIN questions q ON q.id = a.parent_id AND q.accepted_answer_id = a.id
    )) AS accepted_answerers,
    median(date_sub('day', u.creation_date, first_at)::DOUBLE) AS median_delay_days
FROM source_users u
LEFT JOIN (SELECT owner_user_id, min(creation_date) AS first_at FROM posts GROUP BY ALL)
    ON owner_user_id = u.id
WHERE u.creation_date IS NOT NULL
GROUP BY 1
