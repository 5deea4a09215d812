SELECT id AS user_id, * EXCLUDE (id, about_me, age, views, profile_image_url, website_url)
FROM source_users
