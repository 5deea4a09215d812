SELECT id, snapshot_date, display_name, location, reputation
FROM user_snapshots s
WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots WHERE id = s.id)
