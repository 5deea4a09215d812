WITH fates AS (
    SELECT 'posts_questions' AS table_name, creation_date,
        CASE WHEN version_rank = 1 THEN 'fact' ELSE 'superseded' END AS fate
    FROM question_versions
    UNION ALL
    SELECT 'posts_questions', creation_date, 'unlanded' FROM source_questions
    WHERE creation_date IS NULL OR year(creation_date) NOT BETWEEN 2008 AND 2022
    UNION ALL
    SELECT 'posts_answers', creation_date,
        CASE WHEN year(creation_date) BETWEEN 2008 AND 2022 THEN 'fact' ELSE 'unlanded' END
    FROM source_answers
)
SELECT table_name, coalesce(year(creation_date)::VARCHAR, 'none') AS period, count(*) AS source_rows,
    count(*) FILTER (fate = 'unlanded') AS unlanded_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'fact') AS fact_rows
FROM fates
GROUP BY ALL
