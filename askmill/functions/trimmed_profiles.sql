SELECT id, trim(display_name, characters) AS display_name, trim(location, characters) AS location
FROM users, white_space
