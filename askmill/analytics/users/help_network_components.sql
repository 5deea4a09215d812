WITH RECURSIVE solved AS (
    SELECT q.owner_user_id AS asker, a.owner_user_id AS helper
    FROM answers a JOIN questions q ON q.id = a.parent_id AND q.accepted_answer_id = a.id
    WHERE q.owner_user_id <> a.owner_user_id
),
links (near, far) AS (SELECT asker, helper FROM solved UNION SELECT helper, asker FROM solved),
labels (user_id, label) USING KEY (user_id) AS (
    SELECT DISTINCT near, near FROM links
    UNION ALL
    SELECT far, min(changed.label)
    FROM labels changed
    JOIN links ON near = changed.user_id
    JOIN recurring.labels known ON known.user_id = far
    WHERE changed.label < known.label
    GROUP BY far
)
SELECT user_id, (SELECT count(*) FROM links WHERE near = user_id) AS partner_count,
    label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
