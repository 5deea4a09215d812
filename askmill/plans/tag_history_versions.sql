WITH dates AS (
    SELECT snapshot_date, row_number() OVER in_order AS place, lead(snapshot_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM tag_snapshots)
    WINDOW in_order AS (ORDER BY snapshot_date)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY id, tag_name ORDER BY place) AS run
    FROM tag_snapshots JOIN dates USING (snapshot_date)
)
SELECT id AS tag_id, min(snapshot_date) AS valid_from, last(next_date ORDER BY place) AS valid_to,
    last(next_date ORDER BY place) IS NULL AS is_current, tag_name
FROM runs
GROUP BY id, tag_name, run
