SELECT contains(coalesce(body, ''), '<code>') AS has_code,
    suffix(coalesce(title, ''), '?') AS ends_with_mark,
    CASE WHEN length(body) >= 500 THEN 'long' WHEN length(body) >= 200 THEN 'medium' ELSE 'short' END
        AS length_band,
    count(*) AS question_count, count(accepted_answer_id) / count(*) AS accepted_rate,
    avg(score) AS mean_score, avg(view_count) AS mean_views
FROM questions
GROUP BY ALL
