SELECT id, display_name, reputation FROM users
