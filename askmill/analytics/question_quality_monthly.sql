SELECT date_trunc('month', creation_date)::DATE AS creation_month, count(*) AS question_count,
    count(accepted_answer_id) / count(*) AS accepted_rate,
    count(*) FILTER (answer_count = 0) / count(*) AS unanswered_rate, avg(score) AS mean_score,
    median(date_sub('day', creation_date, last_activity_date)::DOUBLE) AS median_days_active
FROM questions
GROUP BY ALL
