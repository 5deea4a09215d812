SELECT last_editor_user_id AS user_id, display_name,
    count(*) FILTER (owner_user_id = last_editor_user_id) AS own_edits,
    count(*) FILTER (owner_user_id IS DISTINCT FROM last_editor_user_id) AS other_edits,
    count(DISTINCT owner_user_id) FILTER (owner_user_id <> last_editor_user_id) AS authors_edited,
    max(last_edit_date) AS latest_edit_at
FROM posts LEFT JOIN users u ON u.id = last_editor_user_id
WHERE last_editor_user_id IS NOT NULL
GROUP BY ALL
