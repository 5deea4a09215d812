WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY creation_year ORDER BY x) AS i,
        count(*) OVER (PARTITION BY creation_year) AS n
    FROM (
        SELECT year(creation_date) AS creation_year, owner_user_id, count(*) AS x
        FROM answers WHERE owner_user_id IS NOT NULL GROUP BY ALL
    )
)
SELECT creation_year, n AS answerers, sum(x)::BIGINT AS answer_count, max(x) / sum(x) AS top_user_share,
    sum(x) FILTER (i > n - ceil(n / 100)) / sum(x) AS top_percent_share,
    sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini
FROM ranked
GROUP BY creation_year, n
