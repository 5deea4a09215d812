-- Relations shared by the cross-check statements. All times are plain UTC timestamps.
WITH source_questions AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(community_owned_date)) AS community_owned_date,
        make_timestamp(epoch_us(creation_date)) AS creation_date,
        make_timestamp(epoch_us(last_activity_date)) AS last_activity_date,
        make_timestamp(epoch_us(last_edit_date)) AS last_edit_date)
    FROM posts_questions
),
source_answers AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(community_owned_date)) AS community_owned_date,
        make_timestamp(epoch_us(creation_date)) AS creation_date,
        make_timestamp(epoch_us(last_activity_date)) AS last_activity_date,
        make_timestamp(epoch_us(last_edit_date)) AS last_edit_date)
    FROM posts_answers
),
source_users AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(creation_date)) AS creation_date,
        make_timestamp(epoch_us(last_access_date)) AS last_access_date)
    FROM users
),
-- The characters with Unicode's White_Space property.
white_space AS (
    SELECT string_agg(chr(point::INTEGER), '') AS characters
    FROM range(12289) AS points (point)
    WHERE point BETWEEN 9 AND 13 OR point BETWEEN 8192 AND 8202
        OR point IN (32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288)
),
raw_questions AS (SELECT * FROM source_questions WHERE year(creation_date) BETWEEN 2008 AND 2022),
answers AS (SELECT * FROM source_answers WHERE year(creation_date) BETWEEN 2008 AND 2022),
question_versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY last_activity_date DESC NULLS LAST, last_edit_date DESC NULLS LAST,
            score DESC NULLS LAST, view_count DESC NULLS LAST, title DESC NULLS LAST
    ) AS version_rank
    FROM raw_questions
),
questions AS (SELECT * EXCLUDE (version_rank) FROM question_versions WHERE version_rank = 1),
tag_pieces AS (
    SELECT id, trim(piece, (SELECT characters FROM white_space)) AS piece
    FROM (SELECT id, unnest(string_split(tags, '|')) AS piece FROM questions)
),
bridge AS (
    SELECT p.id AS question_id, t.id AS tag_id, t.tag_name
    FROM tag_pieces p JOIN tags t ON t.tag_name = p.piece
),
tagged AS (
    SELECT b.tag_name, q.*
    FROM (SELECT DISTINCT question_id, tag_name FROM bridge) b
    JOIN questions q ON q.id = b.question_id
),
posts AS (
    SELECT 'question' AS post_type, id, owner_user_id, creation_date, score, last_editor_user_id,
        last_edit_date
    FROM questions
    UNION ALL
    SELECT 'answer', id, owner_user_id, creation_date, score, last_editor_user_id, last_edit_date
    FROM answers
),
-- The id and the summed measure of every row of the star schema's four tables.
mart_rows AS (
    SELECT 'fact_questions' AS table_name, id, score AS measure FROM questions
    UNION ALL SELECT 'fact_answers', id, score FROM answers
    UNION ALL SELECT 'dim_users', id, reputation FROM users
    UNION ALL SELECT 'dim_tags', id, "count" FROM tags
)
