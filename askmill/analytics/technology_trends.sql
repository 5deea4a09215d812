WITH counts AS (
    SELECT tag_name, year(creation_date) AS creation_year, count(*) AS question_count
    FROM tagged GROUP BY ALL
)
SELECT c.*,
    c.question_count / (SELECT count(*) FROM questions WHERE year(creation_date) = c.creation_year)
        AS share,
    rank() OVER (PARTITION BY c.creation_year ORDER BY c.question_count DESC) AS tag_rank,
    CASE WHEN c.creation_year > 2008 THEN c.question_count - coalesce(b.question_count, 0) END
        AS yearly_change
FROM counts c
LEFT JOIN counts b ON b.tag_name = c.tag_name AND b.creation_year = c.creation_year - 1
