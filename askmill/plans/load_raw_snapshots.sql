SELECT 'users' AS table_name, id, display_name AS label, reputation AS measure
FROM user_snapshots WHERE snapshot_date = DATE '2024-02-01'
UNION ALL
SELECT 'tags', id, tag_name, "count" FROM tag_snapshots WHERE snapshot_date = DATE '2024-02-01'
