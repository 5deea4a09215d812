SELECT * FROM source_users
