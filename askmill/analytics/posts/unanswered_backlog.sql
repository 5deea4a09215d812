WITH lives AS (
    SELECT date_trunc('month', creation_date) AS asked_in,
        date_trunc('month', CASE WHEN first_at < creation_date THEN creation_date ELSE first_at END)
            AS resolved_in
    FROM questions
    LEFT JOIN (SELECT parent_id AS id, min(creation_date) AS first_at FROM answers GROUP BY ALL)
        USING (id)
)
SELECT month::DATE AS calendar_month,
    (SELECT count(*) FROM lives WHERE asked_in = month) AS asked_count,
    (SELECT count(*) FROM lives WHERE resolved_in = month) AS resolved_count,
    (SELECT count(*) FROM lives WHERE asked_in <= month AND coalesce(resolved_in > month, true))
        AS backlog
FROM range(TIMESTAMP '2008-01-01', TIMESTAMP '2023-01-01', INTERVAL 1 MONTH) months (month)
