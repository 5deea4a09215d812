WITH RECURSIVE uses AS (
    SELECT id, tag_name, count(*) OVER (PARTITION BY tag_name) AS uses FROM tagged
),
sizes AS (SELECT DISTINCT tag_name, uses FROM uses),
links AS (
    SELECT a.tag_name AS near, b.tag_name AS far
    FROM uses a JOIN uses b ON a.id = b.id AND a.tag_name <> b.tag_name
    GROUP BY a.tag_name, b.tag_name, a.uses, b.uses
    HAVING count(*) >= 2 AND count(*) * 50 >= a.uses + b.uses - count(*)
),
reach (tag_name, reached) AS (
    SELECT tag_name, tag_name FROM sizes
    UNION SELECT tag_name, far FROM reach JOIN links ON near = reached
)
SELECT r.tag_name, own.uses AS question_count,
    first(reached ORDER BY other.uses DESC, reached) AS ecosystem, count(*) AS ecosystem_size
FROM reach r JOIN sizes own ON own.tag_name = r.tag_name JOIN sizes other ON other.tag_name = reached
GROUP BY r.tag_name, own.uses
