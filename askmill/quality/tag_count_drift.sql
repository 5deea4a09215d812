SELECT t.id AS tag_id, t.tag_name, t."count" AS stated_count, count(q.id) AS question_count,
    t."count" - count(q.id) AS difference
FROM tags t LEFT JOIN tagged q USING (tag_name)
GROUP BY t.id, t.tag_name, t."count"
