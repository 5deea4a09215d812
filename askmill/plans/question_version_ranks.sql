SELECT id AS question_id, version_rank, count(*) OVER (PARTITION BY id) AS version_count,
    version_rank = 1 AS is_current, last_activity_date, last_edit_date, score, view_count, title
FROM question_versions
