WITH compared AS (
    SELECT coalesce(n.id, o.id) AS tag_id,
        CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        concat_ws(',',
            CASE WHEN o.tag_name IS DISTINCT FROM n.tag_name THEN 'tag_name' END,
            CASE WHEN o."count" IS DISTINCT FROM n."count" THEN 'count' END,
            CASE WHEN o.excerpt_post_id IS DISTINCT FROM n.excerpt_post_id THEN 'excerpt_post_id' END,
            CASE WHEN o.wiki_post_id IS DISTINCT FROM n.wiki_post_id THEN 'wiki_post_id' END
        ) AS differing,
        n."count" - o."count" AS count_change
    FROM (SELECT * FROM tag_snapshots WHERE snapshot_date = DATE '2024-03-01') o
    FULL JOIN tags n ON n.id = o.id
)
SELECT tag_id, change_type,
    CASE WHEN change_type = 'changed' THEN differing END AS changed_columns, count_change
FROM compared
WHERE change_type <> 'changed' OR differing <> ''
