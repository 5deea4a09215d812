WITH firsts AS (
    SELECT owner_user_id AS asker, id, creation_date AS asked_at
    FROM questions
    WHERE owner_user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_user_id ORDER BY creation_date, id) = 1
),
newcomers AS (
    SELECT year(asked_at) AS first_year, asked_at,
        (SELECT min(a.creation_date) FROM answers a
            WHERE a.parent_id = f.id AND a.owner_user_id IS DISTINCT FROM f.asker) AS answered_at,
        EXISTS (
            SELECT 1 FROM (
                SELECT owner_user_id, id AS thread, creation_date FROM questions
                UNION ALL SELECT owner_user_id, parent_id, creation_date FROM answers
            ) p
            WHERE p.owner_user_id = f.asker AND p.thread IS DISTINCT FROM f.id
                AND p.creation_date > f.asked_at + INTERVAL 24 HOURS
                AND p.creation_date <= f.asked_at + INTERVAL 365 DAYS
        ) AS returned
    FROM firsts f
    WHERE year(asked_at) < 2022
        AND NOT EXISTS (SELECT 1 FROM answers a WHERE a.owner_user_id = f.asker AND a.creation_date < f.asked_at)
)
SELECT first_year,
    CASE WHEN answered_at IS NULL THEN 'none'
        WHEN answered_at <= asked_at + INTERVAL 24 HOURS THEN 'day' ELSE 'later' END AS reception,
    count(*) AS newcomer_count, count(*) FILTER (returned) AS returned_count,
    count(*) FILTER (returned) / count(*) AS return_rate
FROM newcomers
GROUP BY ALL
