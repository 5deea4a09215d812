WITH compared AS (
    SELECT coalesce(n.id, o.id) AS user_id,
        CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        concat_ws(',',
            CASE WHEN o.display_name IS DISTINCT FROM n.display_name THEN 'display_name' END,
            CASE WHEN o.about_me IS DISTINCT FROM n.about_me THEN 'about_me' END,
            CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
            CASE WHEN o.creation_date IS DISTINCT FROM n.creation_date THEN 'creation_date' END,
            CASE WHEN o.last_access_date IS DISTINCT FROM n.last_access_date
                THEN 'last_access_date' END,
            CASE WHEN o.location IS DISTINCT FROM n.location THEN 'location' END,
            CASE WHEN o.reputation IS DISTINCT FROM n.reputation THEN 'reputation' END,
            CASE WHEN o.up_votes IS DISTINCT FROM n.up_votes THEN 'up_votes' END,
            CASE WHEN o.down_votes IS DISTINCT FROM n.down_votes THEN 'down_votes' END,
            CASE WHEN o.views IS DISTINCT FROM n.views THEN 'views' END,
            CASE WHEN o.profile_image_url IS DISTINCT FROM n.profile_image_url
                THEN 'profile_image_url' END,
            CASE WHEN o.website_url IS DISTINCT FROM n.website_url THEN 'website_url' END
        ) AS differing,
        n.reputation - o.reputation AS reputation_change
    FROM (SELECT * FROM user_snapshots WHERE snapshot_date = DATE '2024-03-01') o
    FULL JOIN users n ON n.id = o.id
)
SELECT user_id, change_type,
    CASE WHEN change_type = 'changed' THEN differing END AS changed_columns, reputation_change
FROM compared
WHERE change_type <> 'changed' OR differing <> ''
