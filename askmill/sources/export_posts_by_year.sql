WITH landed AS (
    SELECT 'posts_questions' AS table_name, id, creation_date, body FROM raw_questions
    UNION ALL SELECT 'posts_answers', id, creation_date, body FROM answers
)
SELECT n.table_name, y.slice_year, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(creation_date) AS first_created, max(creation_date) AS last_created,
    coalesce(sum(length(body)), 0)::BIGINT AS body_chars
FROM (VALUES ('posts_questions'), ('posts_answers')) n (table_name)
CROSS JOIN range(2008, 2023) y (slice_year)
LEFT JOIN landed l ON l.table_name = n.table_name AND year(l.creation_date) = y.slice_year
GROUP BY ALL
