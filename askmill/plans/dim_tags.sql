SELECT id AS tag_id, tag_name, "count" AS tag_count FROM tags
