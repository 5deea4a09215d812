SELECT coalesce(post_type, 'all') AS post_type, coalesce(month, quarter, year, 'all') AS period,
    CASE
        WHEN month IS NOT NULL THEN 'month'
        WHEN quarter IS NOT NULL THEN 'quarter'
        WHEN year IS NOT NULL THEN 'year'
        ELSE 'all'
    END AS grain,
    count(*) AS post_count, count(DISTINCT owner_user_id) AS author_count,
    coalesce(sum(score), 0)::BIGINT AS total_score
FROM (
    SELECT *, strftime(creation_date, '%Y') AS year, year || '-Q' || quarter(creation_date) AS quarter,
        strftime(creation_date, '%Y-%m') AS month
    FROM posts
)
GROUP BY ROLLUP (post_type), ROLLUP (year, quarter, month)
HAVING count(*) > 0
