SELECT * FROM tags
