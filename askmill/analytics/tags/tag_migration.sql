WITH main_tags AS (
    SELECT owner_user_id, year, first(tag_name ORDER BY asked DESC, tag_name) AS tag_name
    FROM (
        SELECT owner_user_id, year(creation_date) AS year, tag_name, count(*) AS asked
        FROM tagged GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT a.year AS from_year, a.tag_name AS from_tag, b.tag_name AS to_tag, count(*) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.year, a.tag_name) AS share
FROM main_tags a JOIN main_tags b ON b.owner_user_id = a.owner_user_id AND b.year = a.year + 1
GROUP BY a.year, a.tag_name, b.tag_name
