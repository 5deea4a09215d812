WITH uses AS (SELECT id, tag_name, count(*) OVER (PARTITION BY tag_name) AS uses FROM tagged)
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS pair_count,
    a.uses AS count_a, b.uses AS count_b,
    count(*) / (a.uses + b.uses - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT id) FROM tagged) / (a.uses * b.uses) AS lift
FROM uses a JOIN uses b ON a.id = b.id AND a.tag_name < b.tag_name
GROUP BY a.tag_name, b.tag_name, a.uses, b.uses
