SELECT id, last_activity_date, score,
    row_number() OVER (
        PARTITION BY id ORDER BY last_activity_date DESC NULLS LAST, score DESC NULLS LAST
    ) AS version_rank,
    count(*) OVER (PARTITION BY id) AS version_count
FROM source_answers
