SELECT table_name, id, creation_date, last_activity_date,
    concat_ws(',',
        CASE WHEN last_activity_date < creation_date THEN 'activity_before_creation' END,
        CASE WHEN negative_views THEN 'negative_views' END,
        CASE WHEN creation_date IS NULL THEN 'no_creation_date' END,
        CASE WHEN no_parent THEN 'no_parent' END,
        CASE WHEN wrong_type THEN 'wrong_post_type' END
    ) AS reasons
FROM (
    SELECT 'posts_questions' AS table_name, id, creation_date, last_activity_date,
        view_count < 0 AS negative_views, false AS no_parent,
        post_type_id IS DISTINCT FROM 1 AS wrong_type
    FROM source_questions
    UNION ALL
    SELECT 'posts_answers', id, creation_date, last_activity_date, false, parent_id IS NULL,
        post_type_id IS DISTINCT FROM 2
    FROM source_answers
)
WHERE reasons <> ''
