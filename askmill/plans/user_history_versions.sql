WITH dates AS (
    SELECT snapshot_date, row_number() OVER in_order AS place, lead(snapshot_date) OVER in_order AS next
    FROM (SELECT DISTINCT snapshot_date FROM user_snapshots)
    WINDOW in_order AS (ORDER BY snapshot_date)
),
runs AS (
    SELECT *,
        place - row_number() OVER (
            PARTITION BY id, display_name, location, reputation ORDER BY place
        ) AS run
    FROM user_snapshots JOIN dates USING (snapshot_date)
)
SELECT id AS user_id, min(snapshot_date) AS valid_from,
    CASE WHEN count(next) = count(*) THEN max(next) END AS valid_to,
    count(next) < count(*) AS is_current, display_name, location, reputation
FROM runs
GROUP BY id, display_name, location, reputation, run
