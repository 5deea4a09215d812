WITH months AS (
    SELECT tag_name,
        unnest(generate_series(
            date_trunc('month', min(creation_date)), TIMESTAMP '2022-12-01', INTERVAL 1 MONTH
        )) AS month
    FROM tagged
    GROUP BY tag_name
),
counts AS (
    SELECT m.tag_name, month::DATE AS creation_month, count(id) AS question_count
    FROM months m
    LEFT JOIN tagged q ON q.tag_name = m.tag_name AND date_trunc('month', creation_date) = month
    GROUP BY ALL
)
SELECT *,
    sum(question_count) OVER (in_order ROWS 11 PRECEDING)::BIGINT AS trailing_year_count,
    sum(question_count) OVER in_order::BIGINT AS running_count
FROM counts
WINDOW in_order AS (PARTITION BY tag_name ORDER BY creation_month)
