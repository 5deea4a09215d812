SELECT *, DATE '2024-04-01' AS snapshot_date FROM source_users
