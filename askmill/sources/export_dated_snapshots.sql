SELECT table_name, snapshot_date, count(*) AS row_count,
    coalesce(sum(measure), 0)::BIGINT AS measure_sum
FROM (
    SELECT 'users' AS table_name, snapshot_date, reputation AS measure
    FROM user_snapshots WHERE snapshot_date <> DATE '2024-04-01'
    UNION ALL SELECT 'users', DATE '2024-04-01', reputation FROM users
    UNION ALL
    SELECT 'tags', snapshot_date, "count" FROM tag_snapshots WHERE snapshot_date <> DATE '2024-04-01'
    UNION ALL SELECT 'tags', DATE '2024-04-01', "count" FROM tags
)
GROUP BY ALL
