WITH widened_questions AS (
    SELECT * FROM source_questions
    WHERE year(creation_date) BETWEEN 2007 AND 2024
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY last_activity_date DESC NULLS LAST, last_edit_date DESC NULLS LAST,
            score DESC NULLS LAST, view_count DESC NULLS LAST, title DESC NULLS LAST
    ) = 1
),
fact_rows AS (
    SELECT 'fact_questions' AS table_name, false AS afterwards, creation_date, score FROM questions
    UNION ALL SELECT 'fact_questions', true, creation_date, score FROM widened_questions
    UNION ALL SELECT 'fact_answers', false, creation_date, score FROM answers
    UNION ALL SELECT 'fact_answers', true, creation_date, score FROM source_answers
        WHERE year(creation_date) BETWEEN 2007 AND 2024
)
SELECT table_name, date_trunc('month', creation_date)::DATE AS creation_month,
    count(*) FILTER (NOT afterwards) AS rows_before, count(*) FILTER (afterwards) AS rows_after,
    coalesce(sum(score) FILTER (afterwards), 0)::BIGINT AS score_sum
FROM fact_rows
GROUP BY ALL
